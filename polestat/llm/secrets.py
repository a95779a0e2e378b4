"""Credentials in texts, told apart from copied examples by who uses them. DataFrame functions only."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polestat.llm.copies import copy_groups, copy_keys
from polestat.llm.tables import stored


class Kind(NamedTuple):
    """A kind of credential: its pattern, the group that holds the secret value and that value's least length."""

    name: str
    pattern: str
    group: int
    least: int


KINDS = (
    Kind("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Kind("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    Kind("hex", r"[0-9a-f]{32,}", 0, 32),
)
# Long unnamed strings of letters and digits. They count as secrets only if few owners use them.
UNNAMED = Kind("unnamed", r"(?<![A-Za-z0-9_+=-])[A-Za-z0-9_+=-]{24,}", 0, 24)
# Credentials are shared within teams, and leaked ones are quoted; those of manuals stand in far more places.
# A live credential left in a text does more harm than a masked example, so the limit is high.
LIVE_OWNERS = 10
CANDIDATE = "struct<start:int,end:int,rank:int,kind:string,value:string>"


def matches(text: Column, kind: Kind, rank: int) -> Column:
    """All matches of a kind in order, as ``CANDIDATE`` structs with code point offsets (end exclusive).

    Spark returns matches without their places. They follow from the lengths of
    the matches and of the pieces of text between them.
    """
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)) if kind.group else found
    rows = F.arrays_zip(F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(found)).alias("before"), found.alias("match"), values.alias("value"))
    none = F.array().cast(f"array<{CANDIDATE}>")

    def placed(done: Column, row: Column) -> Column:
        start = done["at"] + F.length(row["before"])
        end = start + F.length(row["match"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"),
                        row["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    spans = F.aggregate(rows, F.struct(F.lit(0).alias("at"), none.alias("spans")), placed)["spans"]
    return F.when(F.size(found) > 0, F.filter(spans, lambda s: F.length(s["value"]) >= kind.least)).otherwise(none)


def with_candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``candidates``: spans of all kinds by start, then kind. Null and empty texts have none.

    Matches of one kind do not overlap; those of different kinds may. Unnamed
    strings are left out where a named kind covers them. ``copy_keys`` tells
    copies of one document; it is null for rows without candidates.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    out = docs.withColumns({"_named": F.concat(*(matches(text, k, i) for i, k in enumerate(KINDS))),
                            "_unnamed": matches(text, UNNAMED, len(KINDS))})
    apart = F.filter("_unnamed", lambda u: u["value"].rlike("[0-9]") & u["value"].rlike("[A-Za-z]")
                     & ~F.exists("_named", lambda s: (s["start"] < u["end"]) & (u["start"] < s["end"])))
    out = out.withColumn("candidates", F.array_sort(F.concat("_named", apart))).drop("_named", "_unnamed")
    return out.withColumn("copy_keys", F.when(F.size("candidates") > 0, copy_keys(text)))


def with_secrets(found: DataFrame, owner_col: str = "source", repository_col: str = "doc_id", live_owners: int = LIVE_OWNERS) -> DataFrame:
    """``found``, the result of ``with_candidates``, with ``secrets`` in place of ``candidates``.

    The values are hashed and counted over the whole corpus by independent
    owners and by repositories. All copies of one document, edited ones too,
    count as its first owner's, so a value does not turn into an example by
    being copied along with its document. One that more than ``live_owners``
    owners use is a widely copied example; the others look live. A secret is
    (start, end, rank, kind, owners, repositories, live). Named kinds are always
    listed, unnamed strings only if they look live. Rows without an owner or
    repository count as one unknown owner or repository. Rows may repeat.
    """
    found = stored(found.drop("secrets").withColumn("_row", F.monotonically_increasing_id()), "candidates")
    holders = found.where(F.size("candidates") > 0).select(
        "_row", F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"), "candidates", "copy_keys",
        F.xxhash64("copy_keys").alias("document"))
    holders = stored(holders.join(copy_groups(holders), "document", "left").withColumn("component", F.coalesce("component", "document"))
                     .drop("document", "copy_keys"), "holders")
    first = holders.groupBy("component").agg(F.min("owner").alias("first_owner"))
    used = (holders.join(first, "component").select("_row", "owner", "repository", "first_owner", F.explode("candidates").alias("c"))
            .withColumn("hash", F.sha2("c.value", 256)))
    known = used.groupBy("hash").agg(F.countDistinct("first_owner").alias("owners"), F.countDistinct("owner", "repository").alias("repositories"))
    known = stored(known, "owners")
    live = F.col("owners") <= live_owners
    judged = (used.join(known, "hash").where(live | (F.col("c.rank") < len(KINDS)))
              .groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("c.start", "c.end", "c.rank", "c.kind", "owners", "repositories",
                                                                        live.alias("live")))).alias("secrets")))
    kind = judged.schema["secrets"].dataType
    without = found.where(F.size("candidates") == 0).withColumn("secrets", F.array().cast(kind))
    return (found.where(F.size("candidates") > 0).join(judged, "_row", "left").withColumn("secrets", F.coalesce("secrets", F.array().cast(kind)))
            .unionByName(without).drop("_row", "candidates", "copy_keys"))


def masked(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """``text`` with every secret that looks live replaced by ``mask``; spans that overlap get one mask."""

    def cut(done: Column, s: Column) -> Column:
        between = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], F.concat(done["out"], between, F.lit(mask))).otherwise(done["out"]).alias("out"))

    spans = F.filter(secrets, lambda s: s["live"])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.length(text))))).otherwise(text)


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
