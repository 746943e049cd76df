"""The scoring consumer, which publishes one UP or DOWN signal per scorable feature message."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from candlewick.operators.forest import model_features, score
from candlewick.operators.messages import decode_features, encode_messages, has_features
from candlewick.schemas import INT, PREDICTION_PAYLOAD
from candlewick.sources.models import SavedModel, load_model
from candlewick.sources.topics import open_result_topic, open_topic
from candlewick.streaming.runner import StreamRun, emit

# Schema of the predictions this library publishes, including the version of the model used.
SIGNAL_PAYLOAD = StructType(
    [
        *[
            StructField(f.name, INT) if f.name == "prediction" else f
            for f in PREDICTION_PAYLOAD
        ],
        StructField("model_version", INT),
    ]
)

_COPIED_FIELDS = ("ticker", "date", "adj_close", "volume")


def scorable_messages(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """Decode feature messages and keep those with every model feature, regardless of ticker."""
    features = model_features(model)
    fields = list(dict.fromkeys([*_COPIED_FIELDS, *features]))
    return (
        decode_features(messages, fields)
        .filter(has_features(features))
        .select("seq", *fields)
    )


def prediction_messages(scaled: DataFrame, saved_model: SavedModel) -> DataFrame:
    """Score scaled feature rows and encode them as messages, preserving each row's `seq`."""
    scored = score(scaled, saved_model.model).withColumn(
        "model_version", lit(saved_model.version.number)
    )
    return encode_messages(scored, SIGNAL_PAYLOAD.names)


def start_scoring(
    spark: SparkSession, models: str, source: str, destination: str, run: StreamRun
) -> StreamingQuery:
    """Score the feature topic with the latest saved model. Restart to pick up a newer one.

    The query is stateless and logs the number of messages scored per micro-batch. Random forest
    inference costs far more than a shuffle, so messages are repartitioned evenly regardless of
    the topic's partitioning.
    """
    saved_model = load_model(spark, models)
    messages = open_topic(spark, source).subscribe()
    repartitioned = messages.repartition(spark.sparkContext.defaultParallelism, "seq")
    scorable = scorable_messages(repartitioned, saved_model.model)
    topic = open_result_topic(spark, destination)

    def publish_predictions(predictions: DataFrame, batch_id: int) -> None:
        emit(predictions, topic, batch_id, "predictions")

    return run.start_batches(
        prediction_messages(scorable, saved_model), publish_predictions
    )
