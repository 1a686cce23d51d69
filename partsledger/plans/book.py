"""The daily run: new price files become lists, the lists are reconciled and merged, and all of it is stored at once.

A price book is a store (see :mod:`partsledger.sources.versions`) with the tables

* ``files``: every landed file handled so far, with its list or the reason it was refused
* ``price_lists``: the ledger, each list with its status, counters and export
* ``price_lines``: the standard rows of the lists that runs added
* ``items``, ``errors``: reconciled rows and reconciliation errors
* ``key_states``: how far the merge has come for each part; the newest row of a key counts
* ``versions``: price versions that are over
* ``seen_files``: web files handled, for the portals' next listings

The first run takes over the ledger and lines of the table folder. Later runs
read and merge new files only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsledger.operators import exports as X
from partsledger.operators import history as H
from partsledger.operators import ledger as G
from partsledger.plans import ingest, reconciliation
from partsledger.session import checkpoint_dir, store_table
from partsledger.sources.tables import read_table
from partsledger.sources.versions import Store

# Runs after which the states of all keys are written anew as one.
COMPACT_AFTER = 30


def _merge(store: Store, items: DataFrame, lists: DataFrame) -> bool:
    """Fold the lists' rows onto the stored states; write new states and finished versions. True if all states were written."""
    prior, whole = None, False
    if "key_states" in store.tables:
        touched = lists.select("supplier").distinct()
        stored = store.read("key_states")
        whole = len(store.tables["key_states"]) >= COMPACT_AFTER
        prior = _newest(stored if whole else stored.join(touched, "supplier", "left_semi"))
    folded = store_table(H.fold_keys(H.merge_events(items, lists), prior))
    store.write("versions", H.finished_versions(folded))
    states = folded.select(*H.KEY, F.col("state").dropFields("out").alias("state"))
    if whole:
        states = states.unionByName(prior.join(states, list(H.KEY), "left_anti").select(states.columns))
    # Readers find a supplier's parts without opening those of others.
    store.write("key_states", states.repartition("supplier", "part_number"), "supplier")
    return whole or prior is None


def _newest(states: DataFrame) -> DataFrame:
    return states.groupBy(*H.KEY).agg(F.max_by("state", "run").alias("state"))


def refresh(spark: SparkSession, root: str, book: str) -> Store:
    """Take every file of ``root`` that ``book`` has not handled yet, and store the results in one commit."""
    store = Store(spark, book)
    first = store.number < 0
    landed = read_table(spark, root, "landed_files")
    if first:
        lists, seen = read_table(spark, root, "price_lists"), read_table(spark, root, "seen_files")
    else:
        lists, seen = store.read("price_lists"), store.read("seen_files")
        landed = landed.join(store.read("files").select("file_id"), "file_id", "left_anti")
        if landed.isEmpty():
            return store

    rows, verdicts, _ = ingest.read_new_files(spark, root, landed, lists, seen)
    lines = store.write("price_lines", rows.select(G.list_id(F.col("file_id")).alias("price_list_id"), "*"))
    judged = ingest.judge_files(lines, verdicts)
    registered = store.write("registered_lists", G.register_lists(judged.where("has_rows"), lists))

    pending, new_lines = registered, lines.drop("file_id")
    if first:
        base = lists.withColumn("status", F.lit("PENDING"))
        pending = base.unionByName(registered, allowMissingColumns=True)
        new_lines = read_table(spark, root, "price_lines").select(new_lines.columns).unionByName(new_lines)
    items, counters = reconciliation.store_reconciled(new_lines, pending, store.write)
    whole = _merge(store, items, pending)

    brands = read_table(spark, root, "brand_rules")
    everything = pending if first else lists.select(registered.columns).unionByName(registered)
    fresh = items.join(registered.select("price_list_id"), "price_list_id", "left_semi")
    # Versions of an export count earlier lists of its name, so the manifest covers the whole ledger.
    names = X.export_manifest(everything.select("price_list_id"), everything, brands).drop("rows")
    X.write_exports(X.export_rows(fresh, registered, names), store.folder("exports"))
    exported = registered.limit(0).select("price_list_id", F.lit("").alias("export_location"))
    if not registered.isEmpty():
        exported = X.export_locations(spark, store.folder("exports"))
    done = pending.drop("status").join(counters, "price_list_id", "left").join(exported, "price_list_id", "left").withColumn("status", F.lit("MERGED"))
    store.write("price_lists", done)

    outcome = F.when(F.col("has_rows"), G.list_id(F.col("file_id")))
    reason = F.when(F.col("has_rows").isNull(), F.col("reason_without_rows"))
    store.write("files", judged.select("file_id", "channel", "filename", "landed_at", outcome.alias("price_list_id"), reason.alias("reason")))
    handled = ingest.seen_records(judged)
    store.write("seen_files", seen.select(handled.columns).unionByName(handled) if first else handled)

    cursor = judged.where("channel = 'mail'").agg(F.max("source_email_date").cast("string").alias("t")).first().t
    added = ["price_lines", "items", "errors", "versions", "price_lists", "files", "seen_files", *([] if whole else ["key_states"])]
    store.commit(added, ["key_states"] if whole else [], {"mail_cursor": cursor} if cursor else {})
    return store


def book_prices(store: Store) -> DataFrame:
    """The current price of every part in the book."""
    return H.current_prices(_newest(store.read("key_states"))).drop("_current_seq")


def book_versions(store: Store) -> DataFrame:
    """Every price version in the book."""
    return store.read("versions").drop("run").unionByName(H.open_versions(_newest(store.read("key_states"))))


def refresh_price_book(spark: SparkSession, root: str, book: str | None = None) -> DataFrame:
    """Run the daily job on ``book`` (by default a new one beside the session's checkpoints) and return its current prices."""
    return book_prices(refresh(spark, root, book or f"{checkpoint_dir(spark).rstrip('/')}/price-book-{uuid.uuid4().hex}"))
