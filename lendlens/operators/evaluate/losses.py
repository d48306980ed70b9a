"""Error metrics as aggregate expressions, usable with any grouping."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlens.functions.aggregates import share, has_multiple_values
from lendlens.functions.numeric import clip_lower, clip
from lendlens.operators.core.reshape import alias_columns


def regression_errors(actual: Column, predicted: Column) -> list[Column]:
    """Return ``n``, ``r2``, ``mae``, ``mse`` and ``rmse`` over the rows where both values are non-null."""
    error = actual - predicted
    valid_actual = F.when(error.isNotNull(), actual)
    mse = F.avg(error * error)
    r2 = F.when(
        has_multiple_values(valid_actual),
        1 - F.try_divide(mse, F.var_pop(valid_actual)),
    )
    return alias_columns(
        n=F.count(error), r2=r2, mae=F.avg(F.abs(error)), mse=mse, rmse=F.sqrt(mse)
    )


def log_odds(probability: Column, eps: float = 1e-6) -> Column:
    """Return the logit of a probability, after clipping it to ``[eps, 1 - eps]``."""
    clipped = clip(probability, eps, 1 - eps)
    return F.log(clipped / (1 - clipped))


def margin_losses(margin: Column, label: Column) -> list[Column]:
    """Return the mean ``log_loss``, ``hinge_loss`` and ``error_rate``, where ``margin >= 0`` predicts label 1."""
    signed_margin = F.when(label == 1, margin).when(label == 0, -margin)
    log_loss = clip_lower(-signed_margin, 0.0) + F.log1p(F.exp(-F.abs(signed_margin)))
    misclassified = F.when(signed_margin.isNotNull(), (margin >= 0) != (label == 1))
    return alias_columns(
        log_loss=F.avg(log_loss),
        hinge_loss=F.avg(clip_lower(1 - signed_margin, 0.0)),
        error_rate=share(misclassified),
    )
