"""Find credentials in texts and tell widely copied examples from owner-specific, live-looking ones.

Candidates are found with regular expressions inside Spark SQL. Every candidate value is hashed, and the
hashes are counted over the whole corpus by distinct repositories and distinct owners. A value that many
owners carry is a copied example. One that few carry looks live: a leaked key is often copied once or twice.
In a corpus of few owners, half of them are many.

Four kinds of span are reported, with offsets in code points and exclusive ends:

* ``assign``: a password, secret, token or API key followed by ``:`` or ``=`` and a value of 12 or more
  characters,
* ``access``: an access-key identifier of 18 or more characters,
* ``hex``: 16 or more hexadecimal digits,
* ``opaque``: a random-looking run of 20 or more key-like characters mixing digits, capitals and small letters
  that touches no other span, lies in no URL or path, and is carried by few owners and few repositories. These
  are credentials without a telling keyword. What many repositories share, even of one owner, is an identifier.

Null and empty texts have no spans. Repeated rows of a document are scanned once and all get its spans. A null owner or repository counts as one owner or repository of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.llm.tables import corpus_table

KEYWORDS = r"(?i)(password|passwd|secret|token|api_?key)"
ASSIGN = KEYWORDS + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
OPAQUE_CHARS = "[A-Za-z0-9+/_=-]"
#: URLs and paths, which are read over as a whole. A URL with a password before its host is not.
ADDRESS = (
    r"""(?<![A-Za-z0-9])[A-Za-z][A-Za-z0-9+.-]{1,12}://(?![^\s/@]*:[^\s/@]*@)[^\s"'<>()]+"""
    r"""|(?<![A-Za-z0-9.@-])(?:[A-Za-z0-9-]{1,63}\.){1,5}[a-z]{2,10}/[^\s"'<>()]*"""
    r"""|(?<![^\s"'(=])(?:~|\.{1,2}|/[A-Za-z0-9_.-]{1,99})/[^\s"'<>()]+"""
)
#: Runs of one kind of characters: words and numbers have few, random values many.
CHUNK = "[A-Z]?[a-z]+|[A-Z]+|[0-9]+"
LONGEST_CHUNKS = 3.5
LEAST_RANDOM = 12
#: kind -> (pattern, position in the order of kinds). Runs are greedy, so a minimum length inside the
#: pattern finds the same runs as a filter on their length.
PATTERNS = {
    "assign": ASSIGN,
    "access": "AKIA[A-Z0-9]{14,}",
    "hex": "[0-9a-f]{16,}",
    "opaque": f"{ADDRESS}|(?<!{OPAQUE_CHARS}){OPAQUE_CHARS}{{20,}}",
}
BASE_KINDS = ("assign", "access", "hex")
MIN_ASSIGNED = 12
#: A text without a match of this has no span of any kind.
ANY_CANDIDATE = KEYWORDS + r"""["']?\x20*[:=]|(?-i:AKIA[A-Z0-9]{14}|[0-9a-f]{16})|""" + OPAQUE_CHARS + "{20}"
MASK = "[secret]"
#: From so many owners on, a value is widely copied.
EXAMPLE_OWNERS = 5
#: From so many repositories on, an opaque value is an identifier.
SHARED_REPOS = 20


def _matches(kind: str) -> Column:
    """One array of (kind, place, gap before, match) per pattern; ``split`` gives the gaps between matches."""
    pattern = F.lit(PATTERNS[kind])
    found = F.regexp_extract_all("text", pattern, F.lit(0))
    gaps = F.split("text", PATTERNS[kind], -1)
    return F.when(
        F.size(found) > 0,
        F.transform(
            found,
            lambda match, i: F.struct(
                F.lit(kind).alias("kind"),
                i.alias("place"),
                F.length(F.get(gaps, i)).cast("long").alias("gap"),
                match.alias("match"),
            ),
        ),
    )


def _looks_random(value: Column) -> Column:
    """Whether an opaque match is no address and mixes its characters as words and numbers do not."""
    plain = f"(?<![A-Za-z0-9])(?:{CHUNK})(?![A-Za-z0-9])"
    rest = F.regexp_replace(F.regexp_replace(value, plain, ""), "[^A-Za-z0-9]", "")
    return (
        ~value.rlike(f"^(?:{ADDRESS})")
        & (F.length(rest) >= LEAST_RANDOM)
        & (F.regexp_count(rest, F.lit(CHUNK)) * LONGEST_CHUNKS >= F.length(rest))
    )


def candidate_spans(documents: DataFrame, id_col: str, repo_col: str, owner_col: str, text_col: str) -> DataFrame:
    """(row_id, doc_id, repo, owner, kind, rank, start, end, value) of every pattern match that is long enough."""
    texts = documents.select(
        F.col(id_col).alias("doc_id"),
        F.col(repo_col).cast("string").alias("repo"),
        F.col(owner_col).cast("string").alias("owner"),
        F.col(text_col).alias("text"),
    ).where(F.col("text").rlike(ANY_CANDIDATE))
    kinds = F.array(*[F.coalesce(_matches(k), F.array().cast(_SPANS)) for k in PATTERNS])
    rows = texts.select("doc_id", "repo", "owner", F.explode(F.flatten(kinds)).alias("m")).select(
        "doc_id", "repo", "owner", "m.*"
    ).dropDuplicates(["doc_id", "kind", "place"])
    so_far = Window.partitionBy("doc_id", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("match")).over(so_far)
    value = F.when(F.col("kind") == "assign", F.regexp_extract("match", ASSIGN, 2)).otherwise(F.col("match"))
    rank = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    spans = rows.withColumns({"end": end, "value": value, "rank": rank}).withColumn(
        "start", F.col("end") - F.length("match")
    )
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Z]") & F.col("value").rlike("[a-z]")
    mixed &= _looks_random(F.col("value"))
    return spans.where(
        ((F.col("kind") != "assign") | (F.length("value") >= MIN_ASSIGNED)) & ((F.col("kind") != "opaque") | mixed)
    ).select("doc_id", "repo", "owner", "kind", "rank", "start", "end", "value")


_SPANS = "array<struct<kind:string,place:int,gap:bigint,match:string>>"


def ownership(spans: DataFrame) -> DataFrame:
    """(value_hash, n_repos, n_owners) over the whole corpus, pre-aggregated before each shuffle."""
    return (
        spans.groupBy(_value_hash().alias("value_hash"), "owner", "repo")
        .agg(F.lit(1).alias("one"))
        .groupBy("value_hash", "owner")
        .agg(F.count(F.lit(1)).alias("repos"))
        .groupBy("value_hash")
        .agg(F.sum("repos").alias("n_repos"), F.count(F.lit(1)).alias("n_owners"))
    )


def _value_hash() -> Column:
    return F.sha2("value", 256)


def secret_spans(
    documents: DataFrame,
    id_col: str = "doc_id",
    repo_col: str = "doc_id",
    owner_col: str = "source",
    text_col: str = "text",
    example_owners: int = EXAMPLE_OWNERS,
    shared_repos: int = SHARED_REPOS,
) -> DataFrame:
    """One row per span: (doc_id, kind, rank, start, end, value_hash, n_repos, n_owners, live).

    ``live`` holds when fewer than ``example_owners`` owners carry the value, or fewer than half of all owners
    where that is less, but at least two. Opaque values must also be in fewer than ``shared_repos`` repositories.
    """
    owners = documents.select(F.col(owner_col).alias("owner")).distinct().count()
    bar = min(example_owners, max(2, -(-owners // 2)))
    spans = candidate_spans(documents, id_col, repo_col, owner_col, text_col)
    judged = (
        spans.withColumn("value_hash", _value_hash())
        .join(ownership(spans), "value_hash")
        .withColumn("live", (F.col("n_owners") < bar) & ((F.col("kind") != "opaque") | (F.col("n_repos") < shared_repos)))
        .where(F.col("live") | (F.col("kind") != "opaque"))
    )
    # An opaque run inside or across another kind's span is that span's own value.
    by_start = Window.partitionBy("doc_id").orderBy("start", "rank", "end")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    after = by_start.rowsBetween(1, Window.unboundedFollowing)
    keyed = F.col("kind") != "opaque"
    clear = (F.coalesce(F.max(F.when(keyed, F.col("end"))).over(before), F.lit(0)) <= F.col("start")) & (
        F.coalesce(F.min(F.when(keyed, F.col("start"))).over(after), F.col("end")) >= F.col("end")
    )
    return (
        judged.withColumn("clear", clear)
        .where(keyed | F.col("clear"))
        .select("doc_id", "kind", "rank", "start", "end", "value_hash", "n_repos", "n_owners", "live")
    )


def _listed(keep: Column) -> Column:
    """``kind:start:end`` of the spans that hold ``keep``, by start and then kind, comma-joined."""
    item = F.when(keep, F.struct("start", "rank", "end", "kind"))
    return F.concat_ws(
        ",",
        F.transform(
            F.sort_array(F.collect_list(item)), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        ),
    )


def scan_report(documents: DataFrame, spans: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document: span counts by kind, a digest of the keyed spans and the list of all spans."""
    n = lambda keep: F.count(F.when(keep, F.lit(1)))
    base = F.col("kind").isin(*BASE_KINDS)
    found = spans.groupBy("doc_id").agg(
        *[n(F.col("kind") == kind).alias(f"n_{kind}") for kind in PATTERNS],
        n(F.col("live")).alias("n_live"),
        n(~F.col("live")).alias("n_examples"),
        _listed(base).alias("base"),
        _listed(F.lit(True)).alias("spans"),
    )
    counts = [f"n_{kind}" for kind in BASE_KINDS]
    more = ["n_opaque", "n_live", "n_examples"]
    return (
        documents.select(F.col(id_col).alias("doc_id"))
        .join(found, "doc_id", "left")
        .select(
            "doc_id",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
            F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
            F.coalesce("spans", F.lit("")).alias("spans"),
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in more],
        )
    )


def mask_live_secrets(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """``documents`` with every live-looking span of ``text`` replaced by a mask; other texts are unchanged."""
    by_start = Window.partitionBy("doc_id").orderBy("start", "end")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    reach = F.coalesce(F.max("end").over(before), F.lit(-1))
    merged = (
        spans.where("live")
        .withColumn("opens", (F.col("start") > reach).cast("int"))
        .withColumn("part", F.sum("opens").over(by_start))
        .groupBy("doc_id", "part")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("after", F.coalesce(F.lag("end").over(Window.partitionBy("doc_id").orderBy("start")), F.lit(0)))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end", "after"))).alias("_cuts"))
    )
    cut = lambda text, at, size: text.substr(at.cast("int") + 1, size.cast("int"))
    text = F.col("text")
    last = F.element_at("_cuts", -1)["end"]
    masked = F.concat(
        F.array_join(
            F.transform(
                "_cuts", lambda s: F.concat(cut(text, s["after"], s["start"] - s["after"]), F.lit(MASK))
            ),
            "",
        ),
        cut(text, last, F.length(text) - last),
    )
    # Only texts that can hold a span meet the spans; the others never leave their partition.
    may_hold = F.coalesce(text.rlike(ANY_CANDIDATE), F.lit(False))
    touched = (
        documents.where(may_hold)
        .join(merged, "doc_id", "left")
        .withColumn("text", F.when(F.col("_cuts").isNull(), text).otherwise(masked))
    )
    if "n_chars" in documents.columns:
        length = F.when(F.col("_cuts").isNull(), F.col("n_chars")).otherwise(F.length("text"))
        touched = touched.withColumn("n_chars", length.cast("long"))
    touched = touched.select(*documents.columns)
    return documents.where(~may_hold).unionByName(touched)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of the keyed spans, and all spans."""
    documents = corpus_table(spark, tables_dir, "documents")
    return scan_report(documents, secret_spans(documents))
