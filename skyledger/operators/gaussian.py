"""A low-dimensional multivariate Gaussian for scoring rows that may have missing values."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import total


@dataclass(frozen=True)
class Gaussian:
    """The joint distribution of the columns named in ``variables``."""

    variables: Sequence[str]
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, variables: Sequence[str], noise_variance: float
    ) -> "Gaussian":
        """Fit on complete rows in one aggregation, adding measurement noise to the covariance diagonal."""
        n_dims = len(variables)
        upper_indices = np.triu_indices(n_dims)
        terms = [
            *variables,
            *(f"{variables[i]} * {variables[j]}" for i, j in zip(*upper_indices)),
        ]
        complete_df = df.dropna(subset=list(variables))
        moments = complete_df.selectExpr(
            *(f"coalesce(avg({term}), 0)" for term in terms)
        ).first()
        mean = np.array(moments[:n_dims])
        second_moments = np.zeros((n_dims, n_dims))
        second_moments[upper_indices] = second_moments.T[upper_indices] = moments[
            n_dims:
        ]
        return cls(
            variables,
            mean,
            second_moments - np.outer(mean, mean) + noise_variance * np.eye(n_dims),
        )

    def _precisions(self) -> pa.Table:
        """Return the zero-padded precision matrix for each subset of variables, keyed by bitmask."""
        rows = []
        for mask in range(2 ** len(self.variables)):
            is_present = [bool(mask >> bit & 1) for bit in range(len(self.variables))]
            block, precision = np.ix_(is_present, is_present), np.zeros_like(
                self.covariance
            )
            precision[block] = np.linalg.inv(self.covariance[block])
            rows.append(
                {
                    "_present": mask,
                    **{
                        f"_p{i}_{j}": value
                        for (i, j), value in np.ndenumerate(precision)
                    },
                }
            )
        return pa.Table.from_pylist(rows)

    def score(self, df: DataFrame) -> DataFrame:
        """Score each row on its non-null variables, broadcasting one small precision matrix per variable subset.

        Adds ``freedom`` (degrees of freedom, the non-null count), ``score`` (squared Mahalanobis distance) and
        two arrays with nulls for missing variables: ``excess`` (each variable's residual conditional on the
        others) and ``surprise`` (the squared standardized residual).
        """
        indices = range(len(self.variables))
        present_mask = total(
            F.isnotnull(name).cast("long") * 2**bit
            for bit, name in enumerate(self.variables)
        )
        deviations = [
            f"coalesce({name} - {float(mean)!r}D, 0)"
            for name, mean in zip(self.variables, self.mean)
        ]
        weighted_deviations = [
            F.expr(" + ".join(f"_p{i}_{j} * {deviations[j]}" for j in indices))
            for i in indices
        ]
        residuals = [
            F.try_divide(weighted, f"_p{i}_{i}")
            for i, weighted in enumerate(weighted_deviations)
        ]
        precisions_df = F.broadcast(df.sparkSession.createDataFrame(self._precisions()))
        return df.join(precisions_df, present_mask == F.col("_present")).select(
            *df.columns,
            F.bit_count("_present").alias("freedom"),
            total(
                weighted * F.expr(dev)
                for weighted, dev in zip(weighted_deviations, deviations)
            ).alias("score"),
            F.array(*residuals).alias("excess"),
            F.array(
                *(
                    weighted * resid
                    for weighted, resid in zip(weighted_deviations, residuals)
                )
            ).alias("surprise"),
        )
