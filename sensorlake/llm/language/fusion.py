"""Language identification by Bayesian fusion of text, markup, domain suffix and host signals.

    P(language | page)  ~  P(text | language) P(declared | language) P(language | host)

Each page's text contributes a soft vote. Aggregated votes estimate the reliability of declared
languages, and priors for the corpus and for each suffix, domain and host. Each level is smoothed
towards its parent, so a host with few pages backs off to its domain and suffix. A page's own vote
is excluded at these three levels (leave-one-out) to avoid double-counting its text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_position,
    coalesce,
    col,
    exp,
    isnotnull,
    lit,
    map_from_arrays,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from sensorlake.functions.columns import prevent_filter_pushdown, alias_columns
from sensorlake.llm.language.clues import extract_host_levels
from sensorlake.llm.language.text_model import TextModel
from sensorlake.llm.tasks import prepare_workers, text_udf
from sensorlake.operators.joins import lookup
from sensorlake.sources.scratch import materialise

UNDETERMINED = "und"
# Country-code TLDs of countries with one dominant language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "ve"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}
_HOST_LEVELS = ("suffix", "domain", "host")

# Vote totals keyed by declared language. The None key covers all remaining pages.
VotesByDeclared = Mapping[str | None, Sequence[float]]


@dataclass(frozen=True)
class PriorConfig:
    """Hyperparameters for the language priors.

    Each level's prior contributes ``prior_pages`` pseudo-counts to the level below.
    ``declared_trust`` and ``suffix_trust`` are the assumed accuracies of a declared language and
    of a country suffix.
    """

    prior_pages: float = 10.0
    declared_trust: float = 0.9
    suffix_trust: float = 0.7


def identify_languages(
    signals_df: DataFrame,
    key_col: str,
    model: TextModel,
    config: PriorConfig = PriorConfig(),
) -> DataFrame:
    """Return ``key_col``, ``language`` and its ``probability`` for each row from :mod:`.clues`.

    ``text_language``, ``declared_language`` and ``host_language`` give each signal's prediction.
    Ties go to the language that sorts first. Missing signals, such as a null or empty text or URL,
    and signals naming an unknown language are ignored. If no signal remains, or the model has no
    languages, the result is ``und`` with a null probability. Texts are never truncated, every row
    votes and gets a result, other columns are ignored, and empty input produces empty output.
    """
    df = signals_df.select(col(key_col).alias("key"), "text", "host", "declared")
    if model.languages:
        df = _with_posteriors(
            materialise(_compute_votes(df, model), "language-votes"),
            model.languages,
            config,
        )
    else:
        null_array = lit(None).cast("array<double>")
        df = df.withColumns(dict.fromkeys(("vote", "prior", "posterior"), null_array))

    def argmax_language(probabilities_col: str) -> Column:
        position = array_position(probabilities_col, array_max(probabilities_col)).cast(
            "int"
        )
        return try_element_at(lit([*model.languages]).cast("array<string>"), position)

    return df.select(
        col("key").alias(key_col),
        coalesce(argmax_language("posterior"), lit(UNDETERMINED)).alias("language"),
        array_max("posterior").alias("probability"),
        argmax_language("vote").alias("text_language"),
        col("declared").alias("declared_language"),
        when(isnotnull("host"), argmax_language("prior")).alias("host_language"),
    )


def _with_normalised_weights(
    df: DataFrame, output_col: str, weights: Column
) -> DataFrame:
    """Add an array column of weights normalised to sum to 1."""
    total = aggregate(output_col, lit(0.0), lambda acc, weight: acc + weight)
    df = df.withColumn(output_col, prevent_filter_pushdown(weights)).withColumn(
        "total", prevent_filter_pushdown(total)
    )
    return df.withColumn(
        output_col, transform(output_col, lambda x: x / col("total"))
    ).drop("total")


def _compute_votes(df: DataFrame, model: TextModel) -> DataFrame:
    """Return each row's host levels, ``declared`` language and text-based ``vote``."""
    broadcast_model = prepare_workers(df).sparkSession.sparkContext.broadcast(model)
    score_udf = text_udf(
        lambda texts: broadcast_model.value.evidence(texts), pa.list_(pa.float64())
    )
    scored_df = df.select(
        "key",
        "declared",
        *alias_columns(**extract_host_levels("host"), vote=score_udf("text"))
    )
    return _with_normalised_weights(
        scored_df, "vote", transform("vote", lambda x: exp(x))
    )


def _with_posteriors(
    votes_df: DataFrame, languages: Sequence[str], config: PriorConfig
) -> DataFrame:
    """Add ``prior`` and ``posterior`` columns. The posterior is null for rows without evidence."""
    vote_totals = array(
        *(zeroifnull(F.sum(col("vote")[i])) for i in range(len(languages)))
    )
    declared = when(col("declared").isin(*languages), col("declared"))
    votes_by_declared = dict(votes_df.groupBy(declared).agg(vote_totals).collect())

    df = votes_df.withColumn(
        "prior", _corpus_prior(votes_by_declared, languages, config)
    )
    zero_votes = lit([0.0] * len(languages))
    for level in _HOST_LEVELS:
        df = lookup(
            df, votes_df.groupBy(level).agg(vote_totals.alias("peers")), [level]
        )
        row_vote = coalesce("vote", zero_votes)
        peer_votes = zip_with(
            coalesce("peers", row_vote),
            row_vote,
            lambda total, vote: F.abs(total - vote),
        )
        smoothed_counts = zip_with(
            peer_votes, "prior", lambda count, prior: count + config.prior_pages * prior
        )
        df = _with_normalised_weights(df, "prior", smoothed_counts).drop("peers")

    weights = col("prior")
    uniform_likelihood = lit([1.0] * len(languages))
    declared_likelihood = try_element_at(
        _declared_likelihoods(votes_by_declared, languages, config), declared
    )
    for likelihood in (col("vote"), declared_likelihood):
        weights = zip_with(
            weights, coalesce(likelihood, uniform_likelihood), lambda p, q: p * q
        )
    has_evidence = isnotnull("vote") | isnotnull(declared) | isnotnull("host")
    return _with_normalised_weights(df, "posterior", when(has_evidence, weights))


def _corpus_prior(
    votes: VotesByDeclared, languages: Sequence[str], config: PriorConfig
) -> Column:
    """Return the corpus language distribution, weighted towards the country suffix's language."""
    counts = sum(map(np.array, votes.values()), np.ones(len(languages)))
    suffix_matches = array(
        *(col("suffix").isin(*COUNTRY_SUFFIXES.get(lang, ())) for lang in languages)
    )
    base_prior = lit(counts / counts.sum())
    weight = config.suffix_trust
    suffix_prior = zip_with(
        base_prior,
        suffix_matches,
        lambda p, match: (1 - weight) * p + weight * match.cast("int"),
    )
    return when(array_contains(suffix_matches, True), suffix_prior).otherwise(
        base_prior
    )


def _declared_likelihoods(
    votes: VotesByDeclared, languages: Sequence[str], config: PriorConfig
) -> Column:
    """Build a map from declared language to P(declared | language), estimated from the votes."""
    n_languages = len(languages)
    prior_confusion = np.full(
        (n_languages, n_languages),
        (1 - config.declared_trust) / max(n_languages - 1, 1),
    )
    np.fill_diagonal(prior_confusion, config.declared_trust)
    counts = config.prior_pages * prior_confusion + [
        votes.get(lang, [0.0] * n_languages) for lang in languages
    ]
    return map_from_arrays(
        lit([*languages]), array(*map(lit, counts / counts.sum(axis=0)))
    )
