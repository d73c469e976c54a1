"""Tests for how a study schedules model scoring, using a synthetic extract."""

from threading import Event

from bounceback.columns import ENCOUNTER, LABEL
from bounceback.models.classifiers import Classifier
from bounceback.models.study import ClassifierStudy
from bounceback.sources.tables import read_extract_from_folder
from tests.support import collect_rows, write_tables


def test_fast_model_is_scored_while_slow_model_is_still_training(
    spark, tmp_path, monkeypatch
):
    scoring_started = Event()
    original_score = Classifier.score

    def signal_and_score(*args):
        scoring_started.set()
        return original_score(*args)

    def fit_after_scoring_starts(train_set, *_) -> Classifier:
        assert scoring_started.wait(timeout=120)
        return Classifier(train_set.encoder, None)

    monkeypatch.setattr(Classifier, "score", signal_and_score)
    monkeypatch.setattr("bounceback.models.study.fit_booster", fit_after_scoring_starts)
    folder = write_tables(
        tmp_path,
        stay_extract=[{ENCOUNTER: n, LABEL: n % 2, "age": n} for n in range(40)],
    )
    scores_df = ClassifierStudy(read_extract_from_folder(spark, folder)).scores(
        {"fixed_length": ["holdout"], "forest": ["holdout"]}
    )
    assert sorted(collect_rows(scores_df.groupBy("model_name").count())) == [
        ("fixed_length", 10),
        ("forest", 10),
    ]
    assert not any("stay_extract" in path for path in scores_df.inputFiles())
