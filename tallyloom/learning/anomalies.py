"""Anomaly scoring of each transaction against the same customer's other transactions.

A customer profile is a fixed set of sums, so it is partially aggregated before the shuffle.
Scoring is leave-one-out so that an outlier cannot skew its own baseline, and short histories are
smoothed towards a prior computed over all customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, expr

from tallyloom.functions.calendar import utc_hour
from tallyloom.functions.text import literal
from tallyloom.model import CHANNELS, PROVINCES, TRANSACTION_TYPES
from tallyloom.operators.relational import derive
from tallyloom.sources.scratch import materialize

# Weight of the population prior, as a pseudo-count of transactions.
_PRIOR_WEIGHT = 5

# Amounts are heavy-tailed, so they are modelled as Student's t with these degrees of freedom.
_STUDENT_T_DOF = 5

_HOURS_PER_BUCKET = 4


def _slot(value: str, categories: tuple[str, ...]) -> str:
    """Return SQL for a value's 1-based index in ``categories``: 0 if unknown, null if missing."""
    literals = ", ".join(literal(category.upper()) for category in categories)
    return f"int(array_position(array({literals}), upper({value})))"


# Feature name -> (SQL for the bucket index, number of buckets).
_BEHAVIOUR_FEATURES = {
    "hour": (f"int(hour / {_HOURS_PER_BUCKET})", 24 // _HOURS_PER_BUCKET),
    "channel": (_slot("channel", CHANNELS), len(CHANNELS) + 1),
    "place": (_slot("province", PROVINCES), len(PROVINCES) + 1),
}


def score_anomalies(
    transactions: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Score each transaction as the sum of its amount, hour, channel and place surprisals.

    Surprisals are negative log-likelihoods. They are at least 0, and 0 for a missing value.
    ``main_reason`` names the largest. Profiles are built from an earlier ``history`` if given,
    otherwise from ``transactions``. Both inputs are read several times and should be materialized.
    """
    self_count, history = (1, transactions) if history is None else (0, history)
    amount_stats = _compute_amount_stats(history)
    features_df = _add_features(transactions, amount_stats)
    profiles = materialize(
        _build_customer_profiles(_add_features(history, amount_stats)), "profiles"
    )
    surprisals = {"amount": _amount_surprisal(self_count)}
    for feature, priors in _compute_behaviour_priors(profiles).items():
        surprisals[feature] = _behaviour_surprisal(feature, priors, self_count)

    columns = {
        f"{name}_surprise": f"coalesce({sql}, 0)" for name, sql in surprisals.items()
    }
    reason_structs = ", ".join(
        f"({name}_surprise AS size, '{name}' AS reason)" for name in surprisals
    )
    joined_df = features_df.join(profiles, "customer_id", "left").fillna(
        0, profiles.columns
    )
    return derive(joined_df, columns).selectExpr(
        "transaction_id",
        "customer_id",
        "transaction_timestamp",
        "amount",
        *columns,
        f"{' + '.join(columns)} AS anomaly_score",
        f"greatest({reason_structs}).reason AS main_reason",
    )


def _add_feature_buckets(transactions: DataFrame) -> DataFrame:
    return derive(
        transactions.withColumn("hour", utc_hour("transaction_timestamp")),
        {
            "log_amount": "log1p(abs(amount))",
            "type_slot": _slot("transaction_type", TRANSACTION_TYPES),
            **{
                f"{feature}_slot": bucket_sql
                for feature, (bucket_sql, _) in _BEHAVIOUR_FEATURES.items()
            },
        },
    )


def _compute_amount_stats(history: DataFrame) -> DataFrame:
    """Compute the log amount's mean and standard deviation per type, pooling unknown types."""
    stddev = expr("greatest(stddev_pop(log_amount), 0.1) AS spread")
    amount_stats = (
        _add_feature_buckets(history)
        .groupBy("type_slot")
        .agg(avg("log_amount").alias("mean"), stddev)
    )
    return broadcast(materialize(amount_stats, "norms"))


def _add_features(transactions: DataFrame, amount_stats: DataFrame) -> DataFrame:
    """Add the feature buckets and ``size``, the z-score of the log amount within its type."""
    joined_df = _add_feature_buckets(transactions).join(
        amount_stats, "type_slot", "left"
    )
    return derive(joined_df, {"size": "(log_amount - mean) / spread"})


def _build_customer_profiles(features_df: DataFrame) -> DataFrame:
    agg_exprs = [
        "count(size) AS sizes",
        "sum(size) AS size_sum",
        "sum(size * size) AS size_squares",
    ]
    for feature, (_, n_buckets) in _BEHAVIOUR_FEATURES.items():
        counts = ", ".join(
            f"count_if({feature}_slot = {bucket})" for bucket in range(n_buckets)
        )
        agg_exprs += [
            f"array({counts}) AS {feature}_counts",
            f"count({feature}_slot) AS {feature}_total",
        ]
    return features_df.groupBy("customer_id").agg(*map(expr, agg_exprs))


def _compute_behaviour_priors(profiles: DataFrame) -> dict[str, list[float]]:
    """Average each bucket's share across customers, so high-volume customers do not dominate."""
    prior_exprs = []
    for feature, (_, n_buckets) in _BEHAVIOUR_FEATURES.items():
        shares = ", ".join(
            f"(coalesce(sum(try_divide({feature}_counts[{bucket}], {feature}_total)), 0) + 1 / {n_buckets})"
            f" / (count_if({feature}_total > 0) + 1)"
            for bucket in range(n_buckets)
        )
        prior_exprs.append(f"array({shares}) AS {feature}")
    return profiles.selectExpr(*prior_exprs).first().asDict()


def _behaviour_surprisal(feature: str, priors: list[float], self_count: int) -> str:
    """Return SQL for a feature's surprisal. ``self_count`` is 1 for leave-one-out, otherwise 0."""
    prior = (
        f"get(array({', '.join(f'{share:.9e}' for share in priors)}), {feature}_slot)"
    )
    smoothed_count = f"nvl(get({feature}_counts, {feature}_slot), 0) - {self_count} + {_PRIOR_WEIGHT} * {prior}"
    return (
        f"ln(({feature}_total - {self_count} + {_PRIOR_WEIGHT}) / ({smoothed_count}))"
    )


def _amount_surprisal(self_count: int) -> str:
    weight = f"(sizes - {self_count} + {_PRIOR_WEIGHT})"
    mean = f"((size_sum - {self_count} * size) / {weight})"
    sum_squares = f"(size_squares - {self_count} * size * size + {_PRIOR_WEIGHT})"
    variance = f"({sum_squares} / {weight} - pow({mean}, 2))"
    squared_z_score = f"pow(size - {mean}, 2) / greatest({variance}, 0.01)"
    return f"{(_STUDENT_T_DOF + 1) / 2} * log1p({squared_z_score} / {_STUDENT_T_DOF})"
