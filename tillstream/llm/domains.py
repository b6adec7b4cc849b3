"""Soft domain labels for documents: multinomial naive Bayes on hashed words, using DataFrames."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    get,
    lit,
    log,
    pmod,
    posexplode,
    replace,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstream.llm.tables import row_key, sanitize_text
from tillstream.scratch import materialize

MAX_DOMAINS = 64

# Together with `MAX_DOMAINS`, this caps the broadcast model at 32 MB.
_WORD_BUCKETS = 1 << 16
# Words violate the model's independence assumption, so cap a text's weight at about this many words.
_EVIDENCE_WORDS = 16


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes model: `log_priors` of the `domains` and their log-likelihoods per word `bucket`."""

    domains: Sequence[str]
    log_priors: Sequence[float]
    likelihoods: DataFrame

    @classmethod
    def fit(cls, labelled: DataFrame) -> "DomainModel":
        """Fit the model on word counts from (`text`, `domain`) rows, ignoring null domains."""
        training_docs = labelled.where(col("domain").isNotNull())
        words = training_docs.select(col("domain").cast("string"), _explode_words())
        counts = materialize(
            words.groupBy("domain", _word_bucket()).agg(
                count("*").alias("words"), count_if(col("place") == 0).alias("texts")
            )
        )
        totals = counts.groupBy("domain").agg(
            F.sum("texts"),
            F.sum(when(col("bucket").isNotNull(), col("words")).otherwise(0)),
        )
        totals = totals.orderBy("domain").head(MAX_DOMAINS + 1)
        if len(totals) > MAX_DOMAINS:
            raise ValueError(f"the labelled table has more than {MAX_DOMAINS} domains")

        # Smooth with the corpus-wide distribution so that domains with few words aren't penalized.
        total_words = max(sum(n_words for _, _, n_words in totals), 1)
        background = F.sum("words") / total_words
        smoothed = [
            0.9
            * F.sum((col("domain") == domain).cast("long") * col("words"))
            / max(n_words, 1)
            + 0.1 * background
            for domain, _, n_words in totals
        ]
        likelihoods = counts.where("bucket is not null").groupBy("bucket")
        log_likelihoods = array(*map(log, smoothed)).cast("array<double>")
        likelihoods = likelihoods.agg(log_likelihoods.alias("logs"))
        log_priors = [math.log(n_docs) for _, n_docs, _ in totals]
        return cls(
            [domain for domain, _, _ in totals], log_priors, materialize(likelihoods)
        )

    def memberships(self, docs: DataFrame) -> DataFrame:
        """Return `copies`, `tokens` per copy and `posteriors` for each (`doc_id`, `text`) `key`.

        Tokens are words. A text with no known words gets the priors. Only sums are shuffled.
        """
        keyed = docs.select(row_key().alias("key"), "text").select(
            "key.*", _explode_words()
        )
        words = keyed.select("doc_id", "digest", "place", _word_bucket())
        domain_indices = range(len(self.domains))
        sums = (
            words.join(broadcast(self.likelihoods), "bucket", "left")
            .groupBy("doc_id", "digest")
            .agg(
                count_if(col("place") == 0).alias("copies"),
                count("bucket").alias("words"),
                *[F.sum(get("logs", i)).alias(f"log_{i}") for i in domain_indices],
            )
            .withColumn("tokens", expr("words div copies"))
        )
        damping = _EVIDENCE_WORDS / (col("tokens") + _EVIDENCE_WORDS) / col("copies")
        logits = [
            log_prior + damping * coalesce(f"log_{i}", lit(0.0))
            for i, log_prior in enumerate(self.log_priors)
        ]
        return (
            sums.withColumn("logits", array(*logits).cast("array<double>"))
            .withColumn("top", array_max("logits"))
            .withColumn("odds", transform("logits", lambda x: exp(x - col("top"))))
            .withColumn("total", aggregate("odds", lit(0.0), lambda acc, x: acc + x))
            .select(
                struct("doc_id", "digest").alias("key"),
                "copies",
                "tokens",
                transform("odds", lambda x: x / col("total")).alias("posteriors"),
            )
        )


def _explode_words() -> Column:
    """Explode text into (`place`, `word`) rows. Words may be empty, and position 0 always exists."""
    text = sanitize_text()
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    return posexplode(split(text, " ")).alias("place", "word")


def _word_bucket() -> Column:
    return when(col("word") != "", pmod(xxhash64("word"), _WORD_BUCKETS)).alias(
        "bucket"
    )
