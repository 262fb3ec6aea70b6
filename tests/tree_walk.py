"""An independent scorer for saved tree ensembles: the trees as one expression, to check predictions against."""

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.operators import forecast as fc
from wattline.operators.scaling import complete_flag, standardize_columns


def tree_walk_expression(spark: SparkSession, model_path: str, inputs: list[Column]) -> Column:
    """Compile a saved GBT model into one nested ``CASE`` expression.

    Each tree is walked from its saved node table (left when the feature is
    at most the threshold), and the trees' leaf values are added with their
    weights.  The node table is model-sized, not data-sized.
    """
    nodes = spark.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild",
        "nodeData.rightChild", "nodeData.split.featureIndex",
        F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)).alias("threshold"),
    ).collect()
    weights = dict(enumerate(GBTRegressionModel.load(model_path).treeWeights))
    by_tree: dict[int, dict[int, object]] = {}
    for r in nodes:
        by_tree.setdefault(r["treeID"], {})[r["id"]] = r

    def walk(tree: dict[int, object], node_id: int) -> Column:
        n = tree[node_id]
        if n["leftChild"] < 0:
            return F.lit(float(n["prediction"]))
        x = inputs[n["featureIndex"]]
        return F.when(x <= F.lit(float(n["threshold"])), walk(tree, n["leftChild"])).otherwise(
            walk(tree, n["rightChild"]))

    total = F.lit(0.0)
    for tree_id in sorted(by_tree):
        total = total + F.lit(float(weights[tree_id])) * walk(by_tree[tree_id], 0)
    return total


def score_with_tree_walk(spark: SparkSession, features: DataFrame, model_path: str,
                         keys: tuple[str, ...] = ("load_id", "area", "ts")) -> DataFrame:
    """Score feature rows with the compiled tree walk (per-area statistics from the rows)."""
    rows = fc.with_hourly_change(standardize_columns(features))
    g = Window.partitionBy("area")
    rows = rows.select(
        "*",
        (F.sum(F.col("mw").cast("decimal(38,6)")).over(g).cast("double") / F.count("mw").over(g)).alias("mean_mw"),
        fc.load_scale().over(g).alias("scale_mw"),
    ).where(complete_flag())
    pred = tree_walk_expression(spark, f"{model_path}/model", [F.col(c) for c in fc.Z_FEATURES])
    return rows.select(*keys, fc._from_target(pred, fc._anchor(), F.col("scale_mw")).alias("prediction"))
