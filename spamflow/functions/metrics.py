"""Classification metric expressions with ham (label 0) as the positive class.

A zero denominator or a NULL input gives NULL, never NaN or an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def confusion_cells(label="label", prediction="prediction") -> list[Column]:
    """tp, fn, fp, tn counts (ham positive) as aggregate expressions."""
    y, p = _col(label), _col(prediction)
    return [
        F.count_if((y == 0) & (p == 0)).cast("long").alias("tp"),
        F.count_if((y == 0) & (p == 1)).cast("long").alias("fn"),
        F.count_if((y == 1) & (p == 0)).cast("long").alias("fp"),
        F.count_if((y == 1) & (p == 1)).cast("long").alias("tn"),
    ]


def accuracy(tp="tp", fn="fn", fp="fp", tn="tn") -> Column:
    return ratio(_col(tp) + _col(tn), _col(tp) + _col(fn) + _col(fp) + _col(tn))


def precision(tp="tp", fp="fp") -> Column:
    return ratio(tp, _col(tp) + _col(fp))


def recall(tp="tp", fn="fn") -> Column:
    return ratio(tp, _col(tp) + _col(fn))


def f1(precision_col="precision", recall_col="recall") -> Column:
    p, r = _col(precision_col), _col(recall_col)
    return ratio(2 * p * r, p + r)


def with_metrics(df, tp="tp", fn="fn", fp="fp", tn="tn"):
    """Append accuracy, precision, recall and f1 computed from the four cells."""
    return (df.withColumn("accuracy", accuracy(tp, fn, fp, tn))
              .withColumn("precision", precision(tp, fp))
              .withColumn("recall", recall(tp, fn))
              .withColumn("f1", f1("precision", "recall")))
