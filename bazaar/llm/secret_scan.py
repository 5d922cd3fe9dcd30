"""Finding secrets in texts, with false alarms removed by a random forest.

A pattern picks everything that could be a key, token or password. Most of it isn't, so
a forest trained on reviewed findings judges each candidate by its length, its changes
between kinds of characters, how much of it is ordinary words, the path it comes from
and the words before it. All of it runs as column expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.texts import stored

NAMES = r"(?i:pass(?:word|wd)?|pwd|secret|token|api[_-]?key|access[_-]?key|auth|credential)s?"
#: A run of 16 or more key characters with a digit among them, from its first character on.
RUN = r"(?<![\w+/\-])(?=[A-Za-z_+/\-]*+[0-9])[\w+/\-]{16,}+(?:={1,2}(?![\w+/\-]))?"
#: What follows a run that is a whole value: its text's end, or a mark or space that closes it.
CLOSED = r"(?![^\s\"'`,;&|()<>{}\[\]\\.]|\.\w)"
#: Eight or more characters of any kind that a telling name is set to, up to a space, a quote, or the next name or run of a list.
SET = (
    rf"(?<=[=:\s\"'])(?<={NAMES}[\"']?\s?[=:]\s?[\"']?)"
    rf"[^\s\"']{{8,}}?(?=[\s\"']|\z|[,;&|](?:[\w.\-]{{1,40}}+[=:]|{RUN}))"
)
#: Matches the value alone, so that what is before one candidate can be a candidate too.
CANDIDATE = rf"{RUN}{CLOSED}|{SET}|{RUN}"
#: What any candidate contains, found much faster: few texts need the whole pattern.
HINTS = (r"[=:]\s?[\"']?[^\s\"']{8,}", RUN)
#: So many characters in front of a candidate, on its line, are kept as ``before``.
BEFORE = 40

#: Pieces of ordinary words and identifiers.
WORDS = (
    "able access account address admin after again all and app are auth back base build but cache check class client "
    "code com config content count data date default demo dev doc end ent error example field file for form from get "
    "group have home host html http image import index info ing input item key lang last line link list local log "
    "mail main make map max ment min name new next not null num object order other out page param part path port post "
    "process public query read request result root row run sample select server service session set size source start "
    "state status string style system table task temp test text that the this time tion title tool true type update "
    "url use user value version view was web when with word work www year you"
).split()

FEATURES = ["length", "changes", "words", "digits", "capitals", "hex", "named", "assigned", "quoted", "sample_path"]


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = "source") -> DataFrame:
    """One row for each candidate: ``key``, its ``number`` in the text from 0, ``finding``, ``before`` and ``path``."""
    whole = F.col(f"`{text}`")
    found = F.regexp_extract_all(whole, F.lit(CANDIDATE), F.lit(0))
    # The text between candidates, each piece in front of one; the last piece has none behind it.
    between = F.transform(F.split(whole, CANDIDATE, -1), lambda piece: F.right(piece, F.lit(BEFORE)))
    rows = docs.where(whole.rlike(HINTS[0]) | whole.rlike(HINTS[1])).select(
        F.col(f"`{key}`").alias(key),
        (F.col(f"`{path}`").cast("string") if path else F.lit(None).cast("string")).alias("path"),
        F.posexplode(F.arrays_zip(found, between, F.concat(F.array(F.lit("")), found))).alias("number", "__at"),
    )
    finding, piece, previous = (F.col("__at").getField(str(i)) for i in range(3))
    before = F.substring_index(F.right(F.concat(previous, piece), F.lit(BEFORE)), "\n", -1)
    return rows.where(finding.isNotNull()).select(key, "number", finding.alias("finding"), before.alias("before"), "path")


def _share(kind: str) -> Column:
    return 1 - F.length(F.regexp_replace("finding", kind, "")) / F.length("finding")


def with_features(findings: DataFrame) -> DataFrame:
    """Add the forest's inputs to rows of ``finding``, ``before`` and ``path``; null counts as empty."""
    shape = F.col("finding")
    for kind, mark in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0"), ("[^a-zA-Z0-9]+", "-")):
        shape = F.regexp_replace(shape, kind, mark)
    before, path = F.coalesce("before", F.lit("")), F.coalesce("path", F.lit(""))
    values = {
        "length": F.length("finding"),
        "changes": (F.length(shape) - 1) / F.length("finding"),
        "words": 1 - F.length(F.regexp_replace(F.lower("finding"), "|".join(sorted(WORDS, key=len, reverse=True)), "")) / F.length("finding"),
        "digits": _share("[0-9]"),
        "capitals": _share("[A-Z]"),
        "hex": F.col("finding").rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"),
        "named": before.rlike(rf"{NAMES}\W*$"),
        "assigned": before.rlike(r"[=:]\s?[\"']?$"),
        "quoted": before.rlike(r"[\"']$"),
        "sample_path": path.rlike("(?i)test|example|sample|fixture|mock|docs?/"),
    }
    return findings.select("*", *(v.cast("double").alias(f"__{k}") for k, v in values.items()))


def train(reviewed: DataFrame, label: str = "label", most: int = 20_000, trees: int = 20) -> PipelineModel | None:
    """A forest from reviewed findings, labelled 1 for secrets and 0 for false alarms.

    At most ``most`` findings are used, chosen by the hash of their text. None unless
    both labels are there.
    """
    rows = reviewed.where(F.col(label).isin(0, 1) & F.col("finding").isNotNull() & (F.length("finding") > 0))
    rows = rows.orderBy(F.xxhash64("finding", "before", "path")).limit(most)
    rows = stored(with_features(rows).withColumn("__label", F.col(label).cast("double")))
    if rows.select("__label").distinct().count() < 2:
        return None
    inputs = VectorAssembler(inputCols=[f"__{f}" for f in FEATURES], outputCol="__features", handleInvalid="keep")
    forest = RandomForestClassifier(
        featuresCol="__features", labelCol="__label", probabilityCol="__probability", rawPredictionCol="__raw",
        predictionCol="__prediction", numTrees=trees, maxDepth=6, seed=1,
    )
    return PipelineModel([inputs, forest.fit(inputs.transform(rows))])


def scan(
    docs: DataFrame, model: PipelineModel | None, key: str = "doc_id", text: str = "text", path: str | None = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Every candidate in the whole texts of ``docs`` with its ``score`` and whether it ``is_secret``.

    Texts without candidates, null and empty ones too, give no rows; repeated rows give
    theirs each time. Without a model nothing is ruled out: every score is 1.
    """
    rows = with_features(candidates(docs, key, text, path))
    rows = model.transform(rows).withColumn("score", vector_to_array("__probability")[1]) if model else rows.withColumn("score", F.lit(1.0))
    return rows.select(key, "number", "finding", "before", "path", "score", (F.col("score") >= threshold).alias("is_secret"))
