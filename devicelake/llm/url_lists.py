"""URL filters with dated lists: every capture is judged by the entries active when it was fetched.

A list is a log of entries added and removed. Each change opens a validity interval that the
next change of the same entry closes. A capture is looked up by its host, the domains above
it and the folders of its path, and as of its fetch time at most one interval of an entry
holds. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devicelake.llm.tables import computed

# Scheme, user, host, port and path of an absolute URL.
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)"


def lookup_keys(url: Column) -> Column:
    """Entries that could cover a URL: its host and all domains above it, and its host with
    each folder of the path down to the whole path. Hosts are compared in lower case."""
    host = F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit("."))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    steps = F.filter(F.split(F.regexp_extract(url, PATH, 1), "/"), lambda x: x != "")
    folders = F.when(F.size(steps) > 0, F.transform(
        F.sequence(F.lit(1), F.size(steps)), lambda k: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, 1, k), "/"))))
    keys = F.array_distinct(F.concat(domains, F.coalesce(folders, F.array().cast("array<string>"))))
    return F.when(host != "", keys).otherwise(F.array().cast("array<string>"))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``entry, reason, since, until`` from a log of ``entry, changed_at, listed, reason``.

    An entry is a domain or a host with a path. ``until`` is null while an entry is listed. Of
    changes at the same time a removal counts last. Changes without entry or time are ignored.
    """
    log = changes.filter("entry is not null and changed_at is not null").select(
        F.rtrim(F.lower("entry"), F.lit("/")).alias("entry"), "changed_at", F.coalesce("listed", F.lit(False)).alias("listed"), "reason").distinct()
    order = Window.partitionBy("entry").orderBy("changed_at", F.col("listed").desc(), "reason")
    log = log.withColumn("until", F.lead("changed_at").over(order))
    return log.filter("listed and (until is null or changed_at < until)").select("entry", "reason", F.col("changed_at").alias("since"), "until")


def judged_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``page_id, url, fetched_at, blocked, entry, reason`` for each row of ``captures``.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``; other columns are ignored. Of several
    active entries the longest is named. A capture without a usable URL or time matches no entry,
    and with an empty list none does. Repeated captures are reported one by one.

    Small lists are broadcast. With larger ones a domain above many captures, such as ``com``, is a
    frequent key of the join, which adaptive execution divides among tasks.
    """
    # The number keeps repeated captures apart and spreads them over tasks.
    capture = ["number", "page_id", "url", "fetched_at"]
    rows = captures.select(F.monotonically_increasing_id().alias("number"), "page_id", "url", "fetched_at")
    keyed = computed(rows, keys=F.coalesce(lookup_keys(F.col("url")), F.array().cast("array<string>")))
    keyed = keyed.select(*capture, F.explode_outer("keys").alias("key"))
    spans = validity_intervals(changes)
    active = (F.col("key") == F.col("entry")) & (F.col("fetched_at") >= F.col("since")) \
        & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    found = keyed.join(spans, active, "left").groupBy(*capture).agg(
        F.max(F.when(F.col("entry").isNotNull(), F.struct(F.length("entry").alias("n"), "entry", "reason"))).alias("hit"))
    return found.select("page_id", "url", "fetched_at", F.col("hit").isNotNull().alias("blocked"), "hit.entry", "hit.reason")
