"""Regression on categorical columns of any cardinality, fitted with grouped aggregations."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class EffectsModel:
    """A global mean adjusted by a per-category effect for each factor column."""

    mean: float
    multiplicative: bool
    effects: Mapping[str, DataFrame]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column. Categories unseen in training have no effect."""
        prediction = F.lit(self.mean)
        joined = df
        for factor, effects_df in self.effects.items():
            effect_col = f"_effect_{factor}"
            joined = lookup(
                joined, effects_df.withColumnRenamed("effect", effect_col), [factor]
            )
            if self.multiplicative:
                prediction *= F.coalesce(effect_col, F.lit(1.0))
            else:
                prediction += F.zeroifnull(effect_col)
        return joined.select(*df.columns, prediction.alias("prediction"))


def fit_effects(
    df: DataFrame,
    label_col: str,
    factors: Mapping[str, float],
    multiplicative: bool = False,
) -> EffectsModel:
    """Fit the `factors` sequentially, each on the residuals of the previous ones.

    `factors` maps each column to a pseudo-count of rows with no effect. This shrinks the effects
    of rare categories towards neutral, giving the empirical Bayes estimate.
    """
    stats = materialize(
        df.groupBy(*factors).agg(
            F.count("*").alias("size"), F.sum(label_col).alias("observed")
        )
    )
    mean = stats.agg(F.sum("observed") / F.sum("size")).first()[0] or 0.0
    model = EffectsModel(mean, multiplicative, {})
    observed = F.sum("observed")
    expected = F.sum(F.col("prediction") * F.col("size"))
    for factor, pseudo_count in factors.items():
        if multiplicative:
            effect = F.try_divide(
                observed + pseudo_count * mean, expected + pseudo_count * mean
            )
        else:
            effect = (observed - expected) / (F.sum("size") + pseudo_count)
        effects_df = materialize(
            model.predict(stats).groupBy(factor).agg(effect.alias("effect"))
        )
        model = replace(model, effects={**model.effects, factor: effects_df})
    return model
