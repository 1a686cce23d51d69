"""Layout inference and cleaning over raw rows of many differently shaped files.

Each file's layout (which row is the header, which column holds the part
number and which the price) is held as data, so one plan handles any number
of files. Matching a cell against header variants is an equi-join on the
normalised text, except for the few wildcard variants, which are tested by a
broadcast condition join against that bounded rule list. Work is keyed by
file and row, and only the leading rows of a file (at most 150) take part in
header detection, so no step collects a whole file in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Leading rows searched for a header, and how many non-empty ones are candidates.
HEADER_SCAN_ROWS = 150
HEADER_CANDIDATES = 50

# Rows below the header used to score rival price columns.
PRICE_SAMPLE_ROWS = 20

# Length of a run of blank rows that ends a sheet.
BLANK_RUN = 100

# Share of lost rows above which a file is flagged.
LOSS_WARNING = 0.02

# Rows of a failing file shown as samples, and invalid rows listed per file.
SAMPLE_ROWS = 2
FIRST_ERRORS = 10

KIND_RANK = {"exact": 0, "template": 1, "wildcard": 2}

# Characters stripped around a price when scoring rival price columns.
PRICE_SYMBOLS = "$€£¥₹₽₩R "


def norm(text: Column, keep_wildcard: bool = False) -> Column:
    """Upper-cased text with every character outside A-Z and 0-9 removed."""
    keep = "A-Z0-9%" if keep_wildcard else "A-Z0-9"
    return F.regexp_replace(F.upper(text), f"[^{keep}]", "")


def _trim(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def _blank(cell: Column) -> Column:
    return cell.isNull() | (_trim(cell) == "")


def header_patterns(variants: DataFrame, brands: DataFrame, currencies: DataFrame) -> DataFrame:
    """Exact and template variants as concrete normalised patterns.

    Templates expand over every configured brand and currency code; the
    result stays small because the rule tables are small.
    """
    exact = variants.where(F.col("kind") == "exact").select(
        "field", "ord", "kind", norm(F.col("pattern")).alias("key"), F.lit(None).cast("string").alias("currency")
    )
    templates = variants.where(F.col("kind") == "template")
    by_brand = templates.join(
        F.broadcast(brands.select("brand")), F.col("pattern").contains("<BRAND>")
    ).select("field", "ord", "kind", norm(F.replace("pattern", F.lit("<BRAND>"), "brand")).alias("key"),
             F.lit(None).cast("string").alias("currency"))
    by_code = templates.join(
        F.broadcast(currencies.select("code")), F.col("pattern").contains("<CURRENCY_CODE>")
    ).select("field", "ord", "kind", norm(F.replace("pattern", F.lit("<CURRENCY_CODE>"), "code")).alias("key"),
             F.col("code").alias("currency"))
    return exact.unionByName(by_brand).unionByName(by_code).where(F.col("key") != "")


def leading_cells(raw: DataFrame) -> DataFrame:
    """Non-empty cells of the leading rows, with their column and normalised text."""
    lead = raw.where(F.col("row_idx") < HEADER_SCAN_ROWS)
    cells = lead.select("file_id", "row_idx", F.posexplode("cells").alias("col_idx", "cell"))
    return cells.where(F.col("cell").isNotNull() & (F.col("cell") != "")).select(
        "file_id", "row_idx", F.col("col_idx").cast("int").alias("col_idx"), "cell", norm(F.col("cell")).alias("key")
    )


def match_headers(raw: DataFrame, variants: DataFrame, brands: DataFrame, currencies: DataFrame) -> DataFrame:
    """Leading cells matched to item fields: best kind, lowest ord of that kind, template currency."""
    cells = leading_cells(raw)
    patterns = header_patterns(variants, brands, currencies)
    fixed = cells.join(F.broadcast(patterns), "key").select(
        "file_id", "row_idx", "col_idx", "field", "kind", "ord", "currency"
    )
    wild = variants.where(F.col("kind") == "wildcard").select(
        "field", "ord", norm(F.col("pattern"), keep_wildcard=True).alias("like")
    )
    exclusions = variants.where(F.col("kind") == "exclusion").groupBy("field").agg(
        F.collect_list(norm(F.col("pattern"))).alias("excluded")
    )
    rules = wild.join(exclusions, "field", "left")
    wild_hits = cells.join(F.broadcast(rules), F.like(F.col("key"), F.col("like"))).where(
        ~F.coalesce(F.exists("excluded", lambda e: F.col("key").contains(e)), F.lit(False))
    ).select("file_id", "row_idx", "col_idx", "field", F.lit("wildcard").alias("kind"), "ord",
             F.lit(None).cast("string").alias("currency"))
    hits = fixed.unionByName(wild_hits)
    rank = F.when(F.col("kind") == "exact", 0).when(F.col("kind") == "template", 1).otherwise(2)
    best = hits.groupBy("file_id", "row_idx", "col_idx", "field").agg(
        F.min(F.struct(rank.alias("r"), F.col("ord").alias("o"), F.col("kind").alias("k"))).alias("b"),
        F.min_by("currency", F.when(F.col("currency").isNotNull(), F.col("ord"))).alias("currency"),
    )
    return best.select(
        "file_id", "row_idx", "col_idx", "field", F.col("b.k").alias("kind"),
        F.col("b.o").cast("int").alias("ord"), "currency",
    )


def required_fields(variants: DataFrame) -> DataFrame:
    return variants.where("required").select("field").distinct()


def header_candidates(raw: DataFrame) -> DataFrame:
    """The rows of each file that may be its header: the first filled ones."""
    filled = raw.where((F.col("row_idx") < HEADER_SCAN_ROWS) & F.exists("cells", lambda c: c.isNotNull() & (c != "")))
    order = Window.partitionBy("file_id").orderBy("row_idx")
    return filled.select("file_id", "row_idx", F.row_number().over(order).alias("_n")).where(F.col("_n") <= HEADER_CANDIDATES).drop("_n")


def choose_header_row(raw: DataFrame, matches: DataFrame, variants: DataFrame) -> DataFrame:
    """The first of each file's candidate rows whose matches cover every required field."""
    candidates = header_candidates(raw)
    required = required_fields(variants)
    n_required = required.agg(F.count(F.lit(1))).scalar()
    covered = matches.join(F.broadcast(required), "field", "left_semi").groupBy("file_id", "row_idx").agg(
        F.count_distinct("field").alias("_covered")
    )
    full = candidates.join(covered, ["file_id", "row_idx"]).where(F.col("_covered") == n_required)
    header = full.groupBy("file_id").agg(F.min("row_idx").alias("header_row"))
    files = raw.select("file_id").distinct()
    fields = matches.groupBy("file_id", "row_idx").agg(F.array_sort(F.collect_set("field")).alias("matched_fields"))
    return files.join(header, "file_id", "left").join(
        fields.withColumnRenamed("row_idx", "header_row"), ["file_id", "header_row"], "left"
    ).select(
        "file_id", F.col("header_row").cast("int").alias("header_row"),
        F.coalesce("matched_fields", F.array().cast("array<string>")).alias("matched_fields"),
    )


def price_score(cell: Column) -> Column:
    """+1 for a plausible price, 0 for empty, -2 for anything else."""
    t = _trim(cell)
    t = F.regexp_replace(t, r"^(?i:rs\.?)", "")
    t = F.regexp_replace(t, "^[" + PRICE_SYMBOLS + "]+|[" + PRICE_SYMBOLS + "]+$", "")
    has_letter = F.regexp_replace(t, r"[eE][+-]?\d+$", "").rlike(r"\p{L}")
    dotted = F.replace(t, F.lit(","), F.lit("."))
    last_dot = F.regexp_replace(dotted, r"\.(?=.*\.)", "")
    value = last_dot.try_cast("double")
    return (
        F.when(cell.isNull() | (t == ""), F.lit(0))
        .when(has_letter, F.lit(-2))
        .when(value.isNotNull() & (value >= 0) & (value <= 1e12), F.lit(1))
        .otherwise(F.lit(-2))
    )


def choose_price_column(raw: DataFrame, matches: DataFrame, headers: DataFrame) -> DataFrame:
    """Best-scoring price column per file over the rows below its header."""
    rivals = matches.where(F.col("field") == "price").join(
        headers.where(F.col("header_row").isNotNull()).select("file_id", F.col("header_row").alias("row_idx")),
        ["file_id", "row_idx"],
    ).select("file_id", "row_idx", "col_idx", "ord")
    probes = rivals.select(
        "file_id", "col_idx", "ord",
        F.explode(F.sequence(F.col("row_idx") + 1, F.col("row_idx") + PRICE_SAMPLE_ROWS)).alias("row_idx"),
    )
    sampled = probes.join(raw.select("file_id", "row_idx", "cells"), ["file_id", "row_idx"], "left")
    scored = sampled.select(
        "file_id", "col_idx", "ord", price_score(F.get(F.col("cells"), F.col("col_idx"))).alias("s")
    ).groupBy("file_id", "col_idx", "ord").agg(F.sum("s").alias("score"))
    best = scored.groupBy("file_id").agg(
        F.min(F.struct((-F.col("score")).alias("k"), F.col("ord"), F.col("col_idx"), F.col("score"))).alias("b"),
        F.count(F.lit(1)).alias("rivals"),
    )
    return best.select(
        "file_id", F.col("b.col_idx").cast("int").alias("price_col"), F.col("b.score").cast("bigint").alias("score"),
        F.col("rivals").cast("int").alias("rivals"),
    )


def match_json_fields(records: DataFrame, variants: DataFrame, brands: DataFrame, currencies: DataFrame) -> DataFrame:
    """Keys of JSON record files mapped to fields; the first matching key wins."""
    keys = records.where(F.col("row_idx") == 0).select("file_id", F.posexplode("cells").alias("col_idx", "key_text"))
    keyed = keys.select("file_id", F.col("col_idx").cast("int").alias("col_idx"), "key_text",
                        norm(F.col("key_text")).alias("key"))
    wild = variants.where(F.col("kind") == "wildcard").select(
        "field", "ord", F.col("kind"), norm(F.col("pattern")).alias("key"), F.lit(None).cast("string").alias("currency")
    )
    patterns = header_patterns(variants, brands, currencies).unionByName(wild).select("field", "key").distinct()
    hits = keyed.join(F.broadcast(patterns), "key").groupBy("file_id", "field").agg(
        F.min_by(F.struct("col_idx", "key_text"), "col_idx").alias("k")
    )
    required = required_fields(variants)
    n_required = required.agg(F.count(F.lit(1))).scalar()
    ok = hits.join(F.broadcast(required), "field", "left_semi").groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_got")
    ).where(F.col("_got") == n_required).select("file_id", F.lit(True).alias("_ok"))
    return hits.join(ok, "file_id", "left").select(
        "file_id", "field", F.col("k.col_idx").alias("col_idx"), F.col("k.key_text").alias("key_text"),
        F.coalesce("_ok", F.lit(False)).alias("ok"),
    )


def blank_cut(raw: DataFrame, headers: DataFrame) -> DataFrame:
    """Per file with a header: the first row of its first run of 100 blank rows (NULL if none)."""
    below = raw.join(headers.where(F.col("header_row").isNotNull()).select("file_id", "header_row"), "file_id").where(
        F.col("row_idx") > F.col("header_row")
    )
    blank_rows = below.where(F.forall("cells", lambda c: _blank(c))).select("file_id", "row_idx")
    order = Window.partitionBy("file_id").orderBy("row_idx")
    islands = blank_rows.select("file_id", "row_idx", (F.col("row_idx") - F.row_number().over(order)).alias("_island"))
    runs = islands.groupBy("file_id", "_island").agg(F.min("row_idx").alias("start"), F.count(F.lit(1)).alias("n"))
    cut = runs.where(F.col("n") >= BLANK_RUN).groupBy("file_id").agg(F.min("start").alias("cut"))
    return headers.where(F.col("header_row").isNotNull()).select("file_id", "header_row").join(cut, "file_id", "left")


def rows_below_header(raw: DataFrame, headers: DataFrame) -> DataFrame:
    """Rows below each file's header up to its blank-run cut, blank rows included."""
    bounds = blank_cut(raw, headers)
    return raw.join(bounds, "file_id").where(
        (F.col("row_idx") > F.col("header_row")) & (F.col("cut").isNull() | (F.col("row_idx") < F.col("cut")))
    ).select("file_id", "row_idx", "cells", F.forall("cells", lambda c: _blank(c)).alias("blank"))


def trim_blank_tail(raw: DataFrame, headers: DataFrame) -> DataFrame:
    """Non-blank rows below the header, cut at the first run of 100 blank rows."""
    return rows_below_header(raw, headers).where(~F.col("blank")).select("file_id", "row_idx", "cells")


def part_columns(matches: DataFrame, headers: DataFrame) -> DataFrame:
    """Leftmost header cell matching part_number, per file."""
    return matches.where(F.col("field") == "part_number").join(
        headers.select("file_id", F.col("header_row").alias("row_idx")), ["file_id", "row_idx"]
    ).groupBy("file_id").agg(F.min("col_idx").alias("part_col"))


def unwrap_cell(cell: Column) -> Column:
    """Trimmed text with ="...", a leading '=' and surrounding double quotes removed."""
    t = _trim(cell)
    t = F.regexp_replace(t, r'^="(.*)"$', "$1")
    t = F.regexp_replace(t, r"^=", "")
    return F.regexp_replace(t, r'^"(.*)"$', "$1")


def strip_price_prefix(cells: DataFrame, currencies: DataFrame, text: str = "_text") -> DataFrame:
    """Remove the longest currency prefix that starts ``text`` (case-sensitive); suffixes stay.

    All prefixes come along as one array, longest first, so each row finds its own.
    """
    prefixes = currencies.select(F.explode("price_prefixes").alias("p")).where("p != ''").agg(
        F.array_sort(F.collect_set(F.struct((-F.length("p")).alias("order"), "p")))
    )
    longest = F.get(F.filter("_prefixes", lambda x: F.startswith(F.col(text), x["p"])), 0)["p"]
    bare = F.substr(F.col(text), F.coalesce(F.length(longest), F.lit(0)) + 1)
    return cells.withColumn("_prefixes", prefixes.scalar()).withColumn(text, bare).drop("_prefixes")


def parse_price(text: Column, decimal_format: Column) -> Column:
    """(price, error) of cleaned price text under a number format."""
    comma = F.replace(F.replace(text, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    dot = F.replace(text, F.lit(","), F.lit(""))
    number = F.when(decimal_format == "comma", comma).otherwise(dot)
    well_formed = number.rlike(r"^-?(\d+\.?\d*|\.\d+)$")
    value = number.try_cast("decimal(24,10)")
    zero = F.lit(0).cast("decimal(24,10)")
    return (
        F.when(text.isNull() | (text == ""), F.struct(zero.alias("price"), F.lit(None).cast("string").alias("error")))
        .when(well_formed & value.isNotNull() & (value < 0), F.struct(zero.alias("price"), F.lit("NEGATIVE_PRICE").alias("error")))
        .when(well_formed & value.isNotNull(), F.struct(value.alias("price"), F.lit(None).cast("string").alias("error")))
        .otherwise(F.struct(zero.alias("price"), F.lit("INVALID_PRICE").alias("error")))
    )


def clean_prices(kept: DataFrame, price_cols: DataFrame, currencies: DataFrame) -> DataFrame:
    """Every price cell below the header as a decimal under both number formats."""
    cells = kept.join(price_cols.select("file_id", "price_col"), "file_id").select(
        "file_id", "row_idx", F.get(F.col("cells"), F.col("price_col")).alias("raw")
    )
    prepared = strip_price_prefix(cells.withColumn("_text", unwrap_cell(F.col("raw"))), currencies)
    formats = prepared.select("*", F.explode(F.array(F.lit("dot"), F.lit("comma"))).alias("decimal_format"))
    parsed = formats.withColumn("_p", parse_price(F.col("_text"), F.col("decimal_format")))
    return parsed.select(
        "file_id", F.col("row_idx").cast("int").alias("row_idx"), "decimal_format", "raw",
        F.col("_p.price").alias("price"), F.col("_p.error").alias("error"),
    )


def parse_quality(raw: DataFrame, headers: DataFrame, matches: DataFrame) -> DataFrame:
    """Per file: counted and valid rows, loss, warning, failure and the first invalid rows."""
    counted = rows_below_header(raw, headers).join(part_columns(matches, headers), "file_id", "left")
    valid = F.coalesce(~_blank(F.get(F.col("cells"), F.col("part_col"))), F.lit(False))
    stats = counted.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(valid).alias("valid_rows"),
    )
    # The first invalid rows come from a per-file top-k, limited on the map side,
    # so a file with many bad rows never collects them all.
    invalid = counted.where(~valid).select("file_id", "row_idx")
    first = Window.partitionBy("file_id").orderBy("row_idx")
    errors = invalid.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= FIRST_ERRORS).groupBy(
        "file_id"
    ).agg(F.array_sort(F.collect_list(F.col("row_idx").cast("int"))).alias("_invalid"))
    stats = stats.join(errors, "file_id", "left")
    with_header = headers.where(F.col("header_row").isNotNull()).select("file_id").join(stats, "file_id", "left")
    total = F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint")
    good = F.coalesce(F.col("valid_rows"), F.lit(0)).cast("bigint")
    loss = F.when(total > 0, (total - good) / total)
    found = with_header.select(
        "file_id", total.alias("total_rows"), good.alias("valid_rows"), loss.cast("double").alias("loss"),
        F.coalesce(loss > LOSS_WARNING, F.lit(False)).alias("warning"), (good == 0).alias("failed"),
        F.slice(F.coalesce(F.col("_invalid"), F.array().cast("array<int>")), 1, FIRST_ERRORS).cast("array<int>").alias("first_errors"),
    )
    missing = headers.where(F.col("header_row").isNull()).select(
        "file_id", F.lit(None).cast("bigint").alias("total_rows"), F.lit(None).cast("bigint").alias("valid_rows"),
        F.lit(None).cast("double").alias("loss"), F.lit(None).cast("boolean").alias("warning"),
        F.lit(True).alias("failed"), F.lit(None).cast("array<int>").alias("first_errors"),
    )
    return found.unionByName(missing)


def reject_report(kept: DataFrame, matches: DataFrame, headers: DataFrame, price_cols: DataFrame) -> DataFrame:
    """Rows with an empty part number, an empty price or letters in the price."""
    cols = kept.join(part_columns(matches, headers), "file_id", "left").join(
        price_cols.select("file_id", "price_col"), "file_id", "left"
    )
    part = _trim(F.get(F.col("cells"), F.col("part_col")))
    price = _trim(F.get(F.col("cells"), F.col("price_col")))
    reasons = F.filter(
        F.array(
            F.when(part.isNull() | (part == ""), F.lit("EMPTY_PART")),
            F.when(price.isNull() | (price == ""), F.lit("EMPTY_PRICE")),
            F.when(price.rlike("[A-Za-z]"), F.lit("ALPHA_PRICE")),
        ),
        lambda r: r.isNotNull(),
    )
    return cols.select(
        "file_id", F.col("row_idx").cast("int").alias("row_idx"), F.explode(reasons).alias("reason"),
        F.get(F.col("cells"), F.col("part_col")).alias("part_cell"),
        F.get(F.col("cells"), F.col("price_col")).alias("price_cell"),
    )


def reject_counts(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("file_id", "reason").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def currency_evidence(raw: DataFrame, formats: DataFrame, matches: DataFrame, headers: DataFrame,
                      price_cols: DataFrame, currencies: DataFrame) -> DataFrame:
    """Currency candidates per file from the price header, then the first data row."""
    layout = headers.where(F.col("header_row").isNotNull()).select("file_id", "header_row").join(
        price_cols.select("file_id", "price_col"), "file_id"
    )
    header_cells = layout.join(raw.select("file_id", F.col("row_idx").alias("header_row"), "cells"), ["file_id", "header_row"])
    header_text = header_cells.select("file_id", F.upper(F.get(F.col("cells"), F.col("price_col"))).alias("h"))
    template = matches.where(F.col("field") == "price").join(
        layout.select("file_id", F.col("header_row").alias("row_idx"), F.col("price_col").alias("col_idx")),
        ["file_id", "row_idx", "col_idx"],
    ).where(F.col("currency").isNotNull()).select("file_id", F.col("currency").alias("code"))
    codes = currencies.select("ord", "code", "symbol", "price_prefixes")
    word_hits = header_text.join(
        F.broadcast(codes), F.regexp_like(F.col("h"), F.concat(F.lit(r"(?<![\p{L}\p{N}_])"), F.col("code"), F.lit(r"(?![\p{L}\p{N}_])")))
    ).select("file_id", "code")
    header_step = template.unionByName(
        word_hits.join(template.select("file_id").distinct(), "file_id", "left_anti")
    ).withColumn("step", F.lit(0))
    first_row = raw.join(layout, "file_id").where(
        (F.col("row_idx") > F.col("header_row")) & ~F.forall("cells", lambda c: _blank(c))
    ).groupBy("file_id").agg(F.min("row_idx").alias("row_idx"))
    data = first_row.join(raw.select("file_id", "row_idx", "cells"), ["file_id", "row_idx"]).join(layout, "file_id")
    data = data.join(formats.select("file_id", "row_idx", "number_formats"), ["file_id", "row_idx"], "left")
    cell = _trim(F.get(F.col("cells"), F.col("price_col")))
    fmt = F.get(F.col("number_formats"), F.col("price_col"))
    probe = data.select("file_id", cell.alias("cell"), fmt.alias("fmt"), "cells")
    format_step = probe.where(F.col("fmt").isNotNull()).join(
        F.broadcast(codes), F.col("fmt").contains(F.col("symbol")) | F.col("fmt").contains(F.col("code"))
    ).select("file_id", "code").withColumn("step", F.lit(1))
    marks = codes.select("code", F.explode(F.array_union(F.array("symbol"), F.col("price_prefixes"))).alias("mark")).where(
        F.col("mark") != ""
    )
    symbol_step = probe.join(
        F.broadcast(marks), F.col("cell").startswith(F.col("mark")) | F.col("cell").endswith(F.col("mark"))
    ).select("file_id", "code").withColumn("step", F.lit(2))
    code_step = probe.select("file_id", F.explode("cells").alias("c")).join(
        F.broadcast(codes.select("code")), F.upper(_trim(F.col("c"))) == F.col("code")
    ).select("file_id", "code").withColumn("step", F.lit(3))
    steps = header_step.unionByName(format_step).unionByName(symbol_step).unionByName(code_step).distinct()
    ranked = steps.join(F.broadcast(codes.select("code", "ord")), "code")
    grouped = ranked.groupBy("file_id").agg(
        F.min("step").alias("_step"),
        F.array_sort(F.collect_set(F.struct("step", "ord", "code"))).alias("_all"),
    ).select(
        "file_id",
        "_step",
        F.transform(F.filter("_all", lambda x: x["step"] == F.col("_step")), lambda x: x["code"]).alias("_codes"),
    )
    names = F.array(F.lit("header"), F.lit("format"), F.lit("symbol"), F.lit("code"))
    return layout.select("file_id").join(grouped, "file_id", "left").select(
        "file_id",
        F.when(F.col("_step").isNotNull(), F.element_at(names, F.col("_step") + 1)).alias("source"),
        F.coalesce("_codes", F.array().cast("array<string>")).alias("candidates"),
    )


def layout_diagnostics(raw: DataFrame, matches: DataFrame, headers: DataFrame, price_cols: DataFrame,
                       variants: DataFrame) -> DataFrame:
    """Why a layout was chosen or failed: unknown header cells, best row, missing fields, samples."""
    required = variants.where("required").agg(F.array_sort(F.collect_set("field"))).scalar()
    per_row = matches.join(header_candidates(raw), ["file_id", "row_idx"], "left_semi").groupBy("file_id", "row_idx").agg(F.array_sort(F.collect_set("field")).alias("_fields"))
    best_failed = per_row.join(headers.where(F.col("header_row").isNull()).select("file_id"), "file_id").groupBy(
        "file_id"
    ).agg(F.min(F.struct((-F.size("_fields")).alias("k"), F.col("row_idx").alias("row_idx"), F.col("_fields"))).alias("b"))
    header_cells = raw.join(headers.select("file_id", F.col("header_row").alias("row_idx")), ["file_id", "row_idx"]).select(
        "file_id", "row_idx", F.posexplode("cells").alias("col_idx", "cell")
    )
    known = matches.select("file_id", "row_idx", "col_idx").distinct()
    unknown = header_cells.where(F.col("cell").isNotNull() & (_trim(F.col("cell")) != "")).join(
        known, ["file_id", "row_idx", "col_idx"], "left_anti"
    ).groupBy("file_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("col_idx", _trim(F.col("cell")).alias("c")))), lambda s: s["c"])
        .alias("unrecognised")
    )
    price_kind = matches.where(F.col("field") == "price").join(
        headers.select("file_id", F.col("header_row").alias("row_idx")), ["file_id", "row_idx"]
    ).join(price_cols.select("file_id", F.col("price_col").alias("col_idx")), ["file_id", "col_idx"]).select(
        "file_id", (F.col("kind") == "wildcard").alias("wildcard_price")
    )
    base = headers.join(best_failed, "file_id", "left").withColumn("_required", required)
    base = base.join(unknown, "file_id", "left").join(price_kind, "file_id", "left")
    failed = F.col("header_row").isNull()
    best_row = F.when(failed, F.col("b.row_idx")).otherwise(F.col("header_row"))
    matched = F.when(failed, F.coalesce(F.col("b._fields"), F.array().cast("array<string>")))
    samples_src = raw.select("file_id", "row_idx", "cells")
    with_best = base.select(
        "file_id", failed.alias("failed"), best_row.cast("int").alias("best_row"),
        F.when(~failed, F.coalesce("unrecognised", F.array().cast("array<string>"))).alias("unrecognised"),
        matched.alias("matched"),
        F.when(failed, F.array_except("_required", F.coalesce(F.col("b._fields"), F.array().cast("array<string>"))))
        .alias("missing"),
        F.when(~failed, F.coalesce("wildcard_price", F.lit(False))).alias("wildcard_price"),
    )
    sample_rows = with_best.where(F.col("failed") & F.col("best_row").isNotNull()).select(
        "file_id", F.explode(F.sequence(F.col("best_row") + 1, F.col("best_row") + SAMPLE_ROWS)).alias("row_idx")
    ).join(samples_src, ["file_id", "row_idx"]).groupBy("file_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("row_idx", "cells"))), lambda s: s["cells"]).alias("samples")
    )
    return with_best.join(sample_rows, "file_id", "left")
