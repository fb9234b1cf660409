"""Learning a report's English ship type label from its dimensions.

A random forest (Spark ML, trained and applied on the cluster) uses only
physical and message fields: length, breadth, draught, tonnage, antenna
offsets, device class and message type. Evaluation holds out whole vessels,
not rows, so reports of one vessel never sit on both sides.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, functions as F

from quayside.functions.text import strip_first_marker
from quayside.workspace import new_folder, store

NUMERIC_INPUTS = ["shipLength", "shipBreadth", "draft", "dwt", "gt",
                  "toBow", "toStern", "toPort", "toStarboard", "messageType"]
MISSING = -1.0


def features(parsed: DataFrame) -> DataFrame:
    """Numeric feature columns (missing or non-numeric as -1) plus label."""
    cols = [F.coalesce(F.col(c).try_cast("double"), F.lit(MISSING)).alias("f_" + c)
            for c in NUMERIC_INPUTS]
    device = (F.when(F.trim("deviceType") == "A", 1.0)
               .when(F.trim("deviceType") == "B", 2.0).otherwise(0.0)).alias("f_deviceType")
    label = F.lower(F.trim(F.col("shipTypeEnLabel")))
    return parsed.select("*", *cols, device,
                         F.when(label != "", label).alias("label_text"),
                         F.trim(strip_first_marker(F.col("mmsi"))).alias("vessel"))


INPUTS = ["f_" + c for c in [*NUMERIC_INPUTS, "deviceType"]]
# Different training rows for each task.
PART_ROWS = 20_000


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="label_text", outputCol="label"),
        VectorAssembler(inputCols=INPUTS, outputCol="features"),
        RandomForestClassifier(labelCol="label", featuresCol="features", weightCol="weight", numTrees=20,
                               maxDepth=10, seed=7),
    ])


def held_out(vessel: F.Column, share: int = 5) -> F.Column:
    """True for about 1/``share`` of vessels, chosen by a hash of the key."""
    return F.pmod(F.xxhash64(F.coalesce(vessel, F.lit(""))), F.lit(share)) == 0


def labelled_groups(data: DataFrame) -> DataFrame:
    """Labelled rows with equal inputs as one row with their number as ``weight``,
    laid out by their contents alone, so that the same rows give the same forest on
    any cluster."""
    columns = ["label_text", *INPUTS]
    groups = data.where("label_text is not null").groupBy(*columns).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    groups = store(groups, new_folder(data.sparkSession, "ship_types"))
    parts = -(-groups.count() // PART_ROWS) or 1
    return groups.repartition(parts, *columns).sortWithinPartitions(*columns)


def predict_missing(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The predicted label of every row without one, and how good the model is.

    The model learns from four fifths of the vessels. The second table has one row:
    its ``accuracy`` on the labelled reports of the others, and the ``baseline``, the
    share of these that have the label most common among the reports learned from.
    """
    data = features(parsed)
    known, test = data.where("label_text is not null"), held_out(F.col("vessel"))
    train = labelled_groups(known.where(~test))
    model = _pipeline().fit(train)

    def labelled(rows: DataFrame) -> DataFrame:
        # The first stage numbers known labels; rows to predict have none.
        for stage in model.stages[1:]:
            rows = stage.transform(rows)
        return IndexToString(inputCol="prediction", outputCol="predicted", labels=model.stages[0].labelsArray[0]).transform(rows)

    top = train.groupBy("label_text").agg(F.sum("weight").alias("n")).orderBy(F.desc("n"), "label_text").first()[0]
    quality = labelled(known.where(test)).agg(
        F.avg((F.col("predicted") == F.col("label_text")).cast("double")).alias("accuracy"),
        F.avg((F.col("label_text") == top).cast("double")).alias("baseline"),
        F.count(F.lit(1)).alias("n_test"), F.countDistinct("vessel").alias("n_test_vessels"))
    return labelled(data.where("label_text is null")).select("file_name", "line_no", "predicted"), quality
