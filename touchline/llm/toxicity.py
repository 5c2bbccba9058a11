"""Toxicity scores from a chain of linear classifiers.

The categories are predicted one after the other.  Each model is a logistic regression over those
hashed words that a chi-square test ties to its category, and it also sees the probabilities of the
categories before it.  For training, those probabilities come from models that did not see the
document (out-of-fold), so later models learn how far to trust them on new text."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.shared import load, new_path, stored

WORD_FEATURES = 2**17
FOLDS = 3
#: Chance that any word without a tie to the category is chosen.
CHANCE = 1e-6
#: Most labelled documents the chain is fitted on.
LABELLED_DOCUMENTS = 20_000


def _words(docs: DataFrame) -> DataFrame:
    """Adds ``_words``, the hashed set of lower-case words of ``text`` (empty for null)."""
    text = docs.withColumn("_text", F.coalesce(F.col("text"), F.lit("")))
    tokens = RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"[^\p{L}]+").transform(text)
    hashed = HashingTF(inputCol="_tokens", outputCol="_words", numFeatures=WORD_FEATURES, binary=True)
    return hashed.transform(tokens).drop("_text", "_tokens")


def _predict(df: DataFrame, model: PipelineModel | float, category: str) -> DataFrame:
    """Adds the probability of a category."""
    name = f"_p_{category}"
    if isinstance(model, float):
        return df.withColumn(name, F.lit(model))
    scored = model.transform(df).withColumn(name, vector_to_array("_probability")[1])
    return scored.drop("_chosen", "_inputs", "_raw", "_probability", "_prediction")


@dataclass(frozen=True)
class ToxicityChain:
    """Fitted models by category, in chain order.  A category that has only one label value in the
    training rows has that value (0 or 1) in place of a model."""

    models: Mapping[str, PipelineModel | float]

    def score(self, docs: DataFrame, carry: list[str]) -> DataFrame:
        """A row for every row of ``docs``: ``doc`` (struct of the ``carry`` columns) and a
        ``probability`` struct with one field for each category.  A null text scores as empty."""
        df = _words(docs.select(F.struct(*[F.col(c) for c in carry]).alias("doc"), "text")).drop("text")
        earlier: list[str] = []
        for category, model in self.models.items():
            df = _predict(df, model, category)
            earlier.append(category)
        return df.select("doc", F.struct(*[F.col(f"_p_{c}").alias(c) for c in earlier]).alias("probability"))


def fit_chain(labelled: DataFrame, categories: Mapping[str, Column], folds: int = FOLDS) -> ToxicityChain:
    """Fit the chain on ``labelled`` (``doc_id``, ``text`` and what the ``categories`` read).

    ``categories`` maps a name to a true-or-false column, in chain order; a null counts as false.
    The rows are read many times, so pass a bounded table."""
    rows = _words(
        labelled.select(
            "text",
            F.pmod(F.xxhash64("doc_id"), F.lit(folds)).alias("_fold"),
            *[F.coalesce(c, F.lit(False)).cast("double").alias(f"_is_{n}") for n, c in categories.items()],
        )
    ).drop("text")
    rows = stored(rows)
    models: dict[str, PipelineModel | float] = {}
    names = list(categories)
    for name in names:
        fitted = _fit(rows, name, list(models))
        if name != names[-1]:
            held_out = None
            for fold in range(folds):
                rest = _fit(rows.filter(F.col("_fold") != fold), name, list(models))
                part = _predict(rows.filter(F.col("_fold") == fold), rest, name)
                held_out = part if held_out is None else held_out.unionByName(part)
            rows = stored(held_out)
        models[name] = fitted
    return ToxicityChain(models)


def _fit(rows: DataFrame, category: str, earlier: list[str]) -> PipelineModel | float:
    label = f"_is_{category}"
    seen = rows.agg(F.min(label).alias("low"), F.max(label).alias("high")).first()
    if seen["low"] == seen["high"]:
        return float(seen["low"] or 0.0)
    chosen = _tied_words(rows, label)
    if not chosen and not earlier:
        return float(rows.agg(F.avg(label)).first()[0])
    words = [VectorSlicer(inputCol="_words", outputCol="_chosen", indices=chosen)] if chosen else []
    seen_before = [f"_p_{c}" for c in earlier]
    inputs = [*words, VectorAssembler(inputCols=["_chosen"] * len(words) + seen_before, outputCol="_inputs")]
    regression = LogisticRegression(
        featuresCol="_inputs", labelCol=label, regParam=0.001, maxIter=40,
        rawPredictionCol="_raw", probabilityCol="_probability", predictionCol="_prediction",
    )
    model = regression.fit(PipelineModel(inputs).transform(rows))
    # A fitted model drags its training summary, and with it the session, into every task; one that is
    # read back does not.
    path = new_path(rows.sparkSession)
    model.save(path)
    return PipelineModel([*inputs, LogisticRegressionModel.load(path)])


def _tied_words(rows: DataFrame, label: str) -> list[int]:
    """Hashed words that a chi-square test (one degree of freedom) ties to the label."""
    total = rows.agg(F.count(F.lit(1)).alias("rows"), F.sum(label).alias("labelled")).first()
    n, labelled = float(total["rows"]), total["labelled"]
    counts = (
        rows.select(label, F.explode(F.unwrap_udt("_words")["indices"]).alias("word"))
        .groupBy("word")
        .agg(F.sum(label).alias("both"), F.count(F.lit(1)).cast("double").alias("holders"))
    )
    spread = F.col("holders") * (n - F.col("holders")) * labelled * (n - labelled)
    statistic = n * F.pow(n * F.col("both") - F.col("holders") * labelled, 2) / spread
    least = NormalDist().inv_cdf(CHANCE / WORD_FEATURES / 2) ** 2
    tied = counts.filter((F.col("holders") < n) & (statistic > least)).select("word")
    # There are at most WORD_FEATURES of them.
    return sorted(r["word"] for r in tied.collect())


def labelled_documents(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> DataFrame:
    """Texts of at most ``most`` labelled documents, chosen by a hash of the id."""
    chosen = (
        labels.filter("doc_id is not null")
        .select(F.col("doc_id").alias("id"), "quality", "toxic")
        .orderBy(F.xxhash64("id"), "id", "quality", "toxic")
        .limit(most)
    )
    # At most `most` short rows, so broadcasting them is safe at any size of the corpus.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("doc_id", "text", "quality", "toxic")


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityChain:
    """The chain for ``labels`` (``quality``, ``toxic``): low quality first, then toxic."""
    categories = {"low_quality": F.col("quality") == 0, "toxic": F.col("toxic") == 1}
    return fit_chain(stored(labelled_documents(docs, labels)), categories)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their category probabilities and whether they count as toxic."""
    docs = load(spark, folder, "documents")
    scored = fit_on_labels(docs, load(spark, folder, "labels")).score(docs, ["doc_id"])
    return scored.select(
        "doc.doc_id",
        F.col("probability.low_quality").alias("low_quality"),
        F.col("probability.toxic").alias("toxicity"),
        (F.col("probability.toxic") > 0.5).alias("toxic"),
    )
