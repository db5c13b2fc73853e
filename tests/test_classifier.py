"""The learned transport mode against always naming the most frequent one, on routes held out."""

from pyspark.sql import functions as F

from railyard.operators import classifier
from railyard.sources.tables import load_feeds
from railyard.storage import checkpointed


def test_better_than_the_most_frequent_mode(spark, data_dir):
    f = load_feeds(spark, f"{data_dir}/sf0.01")
    features = checkpointed(classifier.route_features(f.routes, f.trips, f.stop_times, f.agency).coalesce(1), "features")
    fitted = classifier.train(features)
    assert fitted.held_out_accuracy > fitted.baseline_accuracy
    predicted = classifier.predict_unknown(fitted, features)
    assert predicted.count() == features.where(F.col("mode").isNull()).count() > 0
    known = {r["mode"] for r in features.where("mode IS NOT NULL").select("mode").distinct().collect()}
    assert {r.predicted_mode for r in predicted.collect()} <= known
