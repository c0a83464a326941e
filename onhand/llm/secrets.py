"""Finding credentials in texts and telling live-looking ones from copied examples.

A span is ``kind:start:end`` in code points, the end exclusive. Everything here is built-in
SQL functions: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onhand.session import ensure_checkpoint_dir
from onhand.sources.tables import read_table

# Kind, pattern, and the least length of a match. The keyword of an assignment may be in
# either case; its value is group 2.
ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
MIN_VALUE = 6
CHUNK = 256       # matches of a text that are placed together


def _spans(text: Column, kind: str, order: int, pattern: str) -> Column:
    """Matches of ``pattern`` as structs (start, order, end, kind, value).

    The text between matches (``split``) and the matches themselves alternate, so their
    lengths add up to the positions. Appending copies the list, so matches are placed in chunks
    that are joined at the end. Texts without a match are not split.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    spans = "array<struct<start:int,order:int,end:int,kind:string,value:string>>"

    def state(at: Column, out: str) -> Column:
        return F.struct(at.alias("at"), F.array().cast(out).alias("out"))

    def place(acc: Column, pair: Column) -> Column:
        begin = acc["at"] + F.char_length(pair["gap"])
        end = begin + F.char_length(pair["hit"])
        value = (F.regexp_extract(pair["hit"], pattern, 2) if kind == "assign" else pair["hit"])
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                        F.lit(kind).alias("kind"), value.alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(span)).alias("out"))

    def place_chunk(acc: Column, chunk: Column) -> Column:
        return F.aggregate(chunk, state(acc["at"], spans), place, lambda placed: F.struct(
            placed["at"].alias("at"), F.concat(acc["out"], F.array(placed["out"])).alias("out")))

    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")), lambda p: p["hit"].isNotNull())
    chunks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(hits), F.lit(1)), F.lit(CHUNK)),
                         lambda first: F.slice(pairs, first, CHUNK))
    found = F.aggregate(chunks, state(F.lit(0), f"array<{spans}>"), place_chunk,
                        lambda acc: F.flatten(acc["out"]))
    return F.when(F.size(hits) > 0, F.filter(
        found, lambda s: F.char_length(s["value"]) >= MIN_VALUE))


def candidate_spans(text: Column) -> Column:
    """All candidates in a text, sorted by start and then assign, access, hex."""
    text = F.coalesce(text, F.lit(""))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,value:string>>")
    kinds = [F.coalesce(_spans(text, kind, i, pattern), none) for i, (kind, pattern) in
             enumerate([("assign", ASSIGN), ("access", ACCESS), ("hex", HEX)])]
    return F.array_sort(F.concat(*kinds))


def span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, repo_col: str, owner_col: str, max_owners: int = 1,
                 max_repositories: int = 10, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``secrets``: an array of structs, one per candidate.

    Each has kind, start, end, value_hash, the number of distinct ``owners`` and
    ``repositories`` (within their owners) holding the value anywhere in the corpus, and
    ``live``: at most ``max_owners`` owners have it, in at most ``max_repositories`` places. A value
    that several owners share, or that one owner repeats everywhere, is a copied example. Null owners and repositories count as one each; a null text has no
    candidates. A column of ``docs`` named ``secrets`` is replaced.

    Candidates are checkpointed once (without texts), because they are counted over the
    corpus and then looked up again. Counting combines (value, owner, repository) first, so a
    value that sits in most documents is spread over all tasks.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keep = [c for c in docs.columns if c not in (text_col, "secrets")]
    found = docs.select(*keep, F.transform(candidate_spans(F.col(text_col)), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        F.sha2(s["value"], 256).alias("value_hash"))).alias("secrets")).checkpoint()
    held = found.where(F.size("secrets") > 0).withColumn(
        "__list", F.sha2(F.concat_ws(",", "secrets.value_hash"), 256))
    uses = held.select(F.explode(F.array_distinct("secrets.value_hash")).alias("__value"),
                       F.col(owner_col).alias("__owner"), F.col(repo_col).alias("__repo"))
    counts = (uses.distinct().groupBy("__value", "__owner").agg(F.count("*").alias("__n"))
              .groupBy("__value").agg(F.count("*").alias("owners"),
                                      F.sum("__n").alias("repositories")))
    # One row per distinct list of values, however many documents carry the same list.
    lists = held.select("__list", F.col("secrets.value_hash").alias("__values")).distinct()
    known = (lists.select("__list", F.posexplode("__values").alias("__at", "__value"))
             .join(counts, "__value").groupBy("__list").agg(F.sort_array(F.collect_list(
                 F.struct("__at", "owners", "repositories"))).alias("__counts")))

    def counted_span(span: Column, at: Column) -> Column:
        uses = F.col("__counts")[at]
        live = (uses["owners"] <= max_owners) & (uses["repositories"] <= max_repositories)
        return F.struct(*[span[c].alias(c) for c in ("kind", "start", "end", "value_hash")],
                        uses["owners"].alias("owners"), uses["repositories"].alias("repositories"),
                        live.alias("live"))

    counted = held.join(known, "__list").withColumn(
        "secrets", F.transform("secrets", counted_span)).select(*keep, "secrets")
    # Documents without candidates, which are most, need no lookup.
    none = F.array().cast(counted.schema["secrets"].dataType)
    return counted.unionByName(found.where(F.size("secrets") == 0).withColumn("secrets", none))


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document, with how many look live and how many are copied.

    A document's source is taken as its owner and the document as the repository.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    found = scan_secrets(docs, repo_col="doc_id", owner_col="source")
    count = lambda test: F.size(F.filter("secrets", test)).cast("long")
    spans = span_text(F.col("secrets"))
    return found.select(
        "doc_id", count(lambda s: s["kind"] == "assign").alias("n_assign"),
        count(lambda s: s["kind"] == "access").alias("n_access"),
        count(lambda s: s["kind"] == "hex").alias("n_hex"),
        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
        count(lambda s: ~s["live"]).alias("n_shared"))
