"""Looking at physical plans."""

from pyspark.sql import DataFrame

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def get_physical_plan(df: DataFrame) -> str:
    """The physical plan as text. After an action, it is the plan that adaptive execution chose."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(df: DataFrame) -> None:
    """No step pairs all rows with all rows, and none leaves the JVM."""
    plan = get_physical_plan(df)
    assert not [step for step in UNSCALABLE_OPERATORS if step in plan]
