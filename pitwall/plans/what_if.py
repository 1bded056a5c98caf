"""What-if entries typed in by users: predicted finishing positions and the order of each field.

Requests arrive as text, as a form sends them. They are typed in one plan,
gaps are filled from the history of form features, and the stored position
pipeline scores all of them in one pass. A prediction depends on its own
request and on the history alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import parse_double, round_half_even
from pitwall.operators.cleaning import column_stats
from pitwall.plans import models as M
from pitwall.plans.profiles import SCENARIO_FORM_COLUMNS, scenario_defaults

REQUEST_COLUMNS = [*M.POSITION_CATEGORICAL, *M.POSITION_NUMERIC]


def request_table(spark: SparkSession, requests: Iterable[Mapping[str, object]]) -> DataFrame:
    """What users typed in, one mapping of field to text each; absent fields are NULL.

    ``request_id`` numbers the requests from 1 in the given order.
    """
    rows = [(i, *(None if r.get(c) is None else str(r[c]) for c in REQUEST_COLUMNS)) for i, r in enumerate(requests, 1)]
    return spark.createDataFrame(rows, "request_id long, " + ", ".join(f"`{c}` string" for c in REQUEST_COLUMNS))


def typed_requests(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Requests as complete model inputs.

    A form average that was left empty takes the driver's, driver-and-race's
    or team's mean; any other gap, and text that is not a number, takes the
    column's exact median over the history.
    """
    medians = column_stats(history, M.POSITION_NUMERIC, "median")
    keys = requests.select(F.col("request_id").alias("resultId"), *M.POSITION_CATEGORICAL)
    form = scenario_defaults(history, keys).select(F.col("resultId").alias("request_id"), *[F.col(c).alias(f"_form_{c}") for c in SCENARIO_FORM_COLUMNS])
    numbers = {}
    for c in M.POSITION_NUMERIC:
        value = parse_double(c)
        if c in SCENARIO_FORM_COLUMNS:
            empty = F.coalesce(F.trim(c), F.lit("")) == ""
            value = F.when(empty, F.col(f"_form_{c}")).otherwise(value)
        numbers[c] = F.coalesce(value, F.lit(medians[c]).cast("double"))
    return requests.join(form, "request_id").select("request_id", *M.POSITION_CATEGORICAL, *[v.alias(c) for c, v in numbers.items()])


def predict_positions(model, requests: DataFrame) -> DataFrame:
    """Predicted finishing position of every typed request, and its place in its race's field."""
    scored = model.transform(requests).select("request_id", *M.POSITION_CATEGORICAL, "grid", F.col("prediction").alias("predicted_position"))
    field = Window.partitionBy("raceName").orderBy("predicted_position", "request_id")
    shown = F.concat(F.lit("P "), round_half_even("predicted_position").cast("long").cast("string"))
    return scored.withColumns({"shown_position": shown, "place": F.row_number().over(field)})


def what_if_positions(spark: SparkSession, root: str, requests: DataFrame, history: DataFrame) -> DataFrame:
    """Score requests with the dataset's stored position pipeline, trained first if there is none yet."""
    model = M.stored_or_train(spark, root, "position_pipeline", M.train_position_regressor)
    return predict_positions(model, typed_requests(requests, history))
