"""Naive Bayes classification of a column's role from its cell values alone.

Each cell produces two tokens: its text, which helps when values recur across tables, and its text
shape, which helps when they do not. The model is a DataFrame with one row per token, so it can
scale with the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import text_shape
from quayside.operators.joins import join_skewed
from quayside.storage.scratch import materialize

# Fraction of a token's likelihood taken from its mean across all roles, to avoid zero likelihoods.
_SMOOTHING = 0.05
# Weights are quantized to integer multiples of this, so their sums do not depend on row order.
_WEIGHT_UNIT = 0.001


@dataclass(frozen=True)
class RoleModel:
    """A naive Bayes model that maps each ``token`` to its ``weights``, one per role."""

    roles: Sequence[str]
    tokens: DataFrame

    @classmethod
    def fit(cls, cells: DataFrame, roles: Sequence[str]) -> "RoleModel":
        """Fit on a DataFrame of ``cell`` and ``role``. Ties resolve to the role listed first."""
        count_exprs = [F.count_if(F.col("role") == role) for role in roles]
        token_counts = materialize(
            _with_tokens(cells)
            .groupBy("token")
            .agg(F.array(*count_exprs).alias("counts"))
        )
        counts = [F.col("counts")[i] for i in range(len(roles))]
        totals = token_counts.agg(*map(F.sum, counts)).first()
        likelihoods = [
            count / (total or 1) for count, total in zip(counts, totals, strict=True)
        ]
        mean = sum(likelihoods) / len(roles)

        def to_weight(likelihood: Column) -> Column:
            lift = (1 - _SMOOTHING) * F.try_divide(likelihood, mean) + _SMOOTHING
            return F.floor(F.ln(lift) / _WEIGHT_UNIT)

        return cls(
            roles,
            token_counts.select(
                "token", F.array(*map(to_weight, likelihoods)).alias("weights")
            ),
        )

    def predict(self, cells: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return each column's non-null cell count (``n_cells``) and ``predicted_role``."""
        weights = F.col("weights")
        n_uses = F.col("n_uses")
        # A few text shapes cover most cells, and their rows compress too well for Spark to split
        # the skewed partitions. Pre-aggregate so each token reaches the join once per column.
        counts = (
            _with_tokens(cells)
            .groupBy(*keys, "kind", "token")
            .agg(F.count("*").alias("n_uses"))
        )
        scores = [
            F.zeroifnull(F.sum(weights[i] * n_uses)) for i in range(len(self.roles))
        ]
        best_position = F.array_position("evidence", F.array_max("evidence")).cast(
            "int"
        )
        role = F.element_at(F.lit(list(self.roles)), best_position)
        return (
            join_skewed(counts, self.tokens, "token")
            .groupBy(*keys)
            .agg(
                F.zeroifnull(F.sum(F.when(F.col("kind") == 0, n_uses))).alias(
                    "n_cells"
                ),
                F.array(*scores).alias("evidence"),
            )
            .select(*keys, "n_cells", role.alias("predicted_role"))
        )


def _with_tokens(cells: DataFrame) -> DataFrame:
    tokens = F.array(F.xxhash64("cell"), F.xxhash64(text_shape(F.trim("cell"))))
    return cells.dropna(subset="cell").select(
        "*", F.posexplode(tokens).alias("kind", "token")
    )
