"""Secrets in text, told apart from published examples by who else holds them.

A credential copied into many places, as documentation examples are, opens nothing.  One that a
single owner holds probably works.  So the hashes of all candidates are counted over the corpus.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymetrics.session import with_checkpoints


class Kind(NamedTuple):
    """A pattern, the group that holds the secret, its least length, whether each match is reported, and what a secret must contain.

    Matches of an unsure kind are reported only if they look live.
    """

    name: str
    pattern: str
    group: int
    least: int
    sure: bool = True
    contains: tuple[str, ...] = ()


#: In the order in which spans with the same start are listed.
KINDS = [
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Kind("hex", r"[0-9a-f]{24,}", 0, 24),
    Kind("pem", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[A-Za-z0-9+/=\s]+", 0, 60, False),
    Kind("mixed", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}", 0, 24, False, ("[0-9]", "[A-Z]", "[a-z]")),
]

#: Characters of the pieces in which a text is kept at hand while its secrets are masked.
PIECE_BITS = 12
PIECE = 1 << PIECE_BITS


def find_matches(text: Column, number: int) -> Column:
    """All leftmost, non-overlapping matches of a kind: an array of kind, at (from 0), before, size and secret.

    ``before`` counts the characters since the match before, ``size`` those of the match itself, so
    their running sum gives the places.
    """
    kind = KINDS[number]
    between, whole = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    secret = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))
    matches = F.filter(F.arrays_zip(between.alias("before"), whole.alias("whole"), secret.alias("secret")), lambda match: match["whole"].isNotNull())
    found = F.transform(matches, lambda match, at: F.struct(
        F.lit(number).alias("kind"), at.alias("at"), F.length(match["before"]).alias("before"), F.length(match["whole"]).alias("size"), match["secret"].alias("secret")
    ))
    return F.when(text.rlike(kind.pattern), found).otherwise(F.array().cast("array<struct<kind:int,at:int,before:int,size:int,secret:string>>"))


def _is_secret(kind: Column, secret: Column) -> Column:
    """Whether the match is long enough for its kind and contains what it needs."""
    fits = [reduce(lambda so_far, part: so_far & secret.rlike(part), one.contains, F.length(secret) >= one.least) for one in KINDS]
    return reduce(lambda so_far, number: so_far | ((kind == number) & fits[number]), range(len(KINDS)), F.lit(False))


def scan_secrets(
    documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", repository: Column | str = "source", owner: Column | str = "source", most_owners: int = 4
) -> DataFrame:
    """Find the secrets of every text and how widely each one is held.

    Returns doc_id, text_key (a hash of the text, to join by where ids repeat) and secrets: an array
    of start, kind, end, owners, repositories (how many hold the same secret) and live, sorted by
    start and order of ``KINDS``.  A secret is live if at most ``most_owners`` owners hold it.
    ``covered`` (where the secrets before it end) and ``area_live`` serve ``mask_secrets``.
    Spans may overlap between kinds, but not within one.  A null text counts as empty, a null owner
    or repository as one of its own.  Repeated rows are returned once each.

    Candidates are reduced to distinct holders before they are counted, so a secret in a third of
    all documents costs one row for each task and holder.
    """
    with_checkpoints(documents.sparkSession)
    column = lambda name: F.col(f"`{name}`") if isinstance(name, str) else name
    body = F.coalesce(column(text).cast("string"), F.lit(""))
    rows = documents.select(column(doc_id).alias("doc_id"), column(repository).alias("repository"), column(owner).alias("owner"), body.alias("text"))
    found = F.concat(*(find_matches(F.col("text"), number) for number in range(len(KINDS))))
    rows = rows.select("doc_id", "repository", "owner", F.xxhash64("text").alias("text_key"), found.alias("found")).checkpoint()
    matches = rows.where(F.size("found") > 0).select("doc_id", "text_key", "repository", "owner", F.inline("found"))
    matches = matches.withColumn("secret_key", F.when(_is_secret(F.col("kind"), F.col("secret")), F.xxhash64("secret"))).drop("secret")
    holders = matches.where("secret_key is not null").select("secret_key", F.struct("owner").alias("owner"), F.struct("owner", "repository").alias("repository")).distinct()
    held = holders.groupBy("secret_key", "owner").agg(F.count("*").alias("repositories"))
    held = held.groupBy("secret_key").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))

    one_text = ["doc_id", "text_key"]
    places = Window.partitionBy(*one_text, "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    spans = matches.drop("repository", "owner").dropDuplicates([*one_text, "kind", "at"]).withColumn("end", F.sum(F.col("before") + F.col("size")).over(places).cast("int"))
    live = F.col("owners") <= most_owners
    sure = F.col("kind").isin([number for number, kind in enumerate(KINDS) if kind.sure])
    judged = spans.withColumn("start", F.col("end") - F.col("size")).join(held, "secret_key").withColumn("live", live).where(sure | F.col("live"))
    # Secrets that overlap form an area, which is masked as one.
    earlier = Window.partitionBy(*one_text).orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    judged = judged.withColumn("covered", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    areas = Window.partitionBy(*one_text).orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, 0)
    judged = judged.withColumn("area", F.count_if(F.col("start") >= F.col("covered")).over(areas))
    judged = judged.withColumn("area_live", F.max("live").over(Window.partitionBy(*one_text, "area")))
    name = F.element_at(F.array(*(F.lit(kind.name) for kind in KINDS)), F.col("kind") + 1)
    secret = F.struct("start", F.col("kind").alias("order"), name.alias("kind"), "end", "owners", "repositories", "live", "covered", "area_live")
    judged = judged.groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")).agg(F.sort_array(F.collect_list(secret)).alias("secrets"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key"))
    listed = F.transform("secrets", lambda item: item.dropFields("order"))
    none = F.array().cast("array<struct<start:int,kind:string,end:int,owners:bigint,repositories:bigint,live:boolean,covered:int,area_live:boolean>>")
    return rows.join(judged, same, "left").select("doc_id", "text_key", F.coalesce(listed, none).alias("secrets"))


def _cut(pieces: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` of a text given in pieces of ``PIECE`` characters."""
    first, last = F.shiftright(start, PIECE_BITS), F.shiftright(end, PIECE_BITS)
    piece = lambda at: F.coalesce(F.get(pieces, at), F.lit(""))
    head = F.substr(piece(first), start.bitwiseAND(PIECE - 1) + 1, F.lit(PIECE))
    within = F.substr(piece(first), start.bitwiseAND(PIECE - 1) + 1, end - start)
    between = F.array_join(F.slice(pieces, first + 2, last - first - 1), "")
    return F.when(first == last, within).otherwise(F.concat(head, between, F.substr(piece(last), F.lit(1), end.bitwiseAND(PIECE - 1))))


def mask_secrets(text: Column, secrets: Column) -> Column:
    """The text with each secret replaced by ``<SECRET>``, or ``<EXAMPLE>`` if it isn't live; overlapping ones become one."""
    heads = F.filter(secrets, lambda item: item["start"] >= item["covered"])
    last = F.get(secrets, F.size(secrets) - 1)
    mark = lambda item: F.when(item["area_live"], "<SECRET>").otherwise("<EXAMPLE>")

    def masked(pieces: Column) -> Column:
        shown = F.transform(heads, lambda item: F.concat(_cut(pieces, item["covered"], item["start"]), mark(item)))
        return F.concat(F.array_join(shown, ""), _cut(pieces, F.greatest(last["covered"], last["end"]), F.length(text)))

    # In a lambda, the pieces are made once for each text.
    pieces = F.array(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)))
    return F.when(F.size(secrets) > 0, F.get(F.transform(pieces, masked), F.lit(0))).otherwise(text)
