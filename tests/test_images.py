"""Image topic parsing, image state and rollup upserts against their reference SQL."""

import pytest

from lotstream.plans import images
from tests.oracle import assert_same_rows

CASES = [
    (images.image_topic_parse_job, images.IMAGE_TOPIC_PARSE_SQL),
    (images.image_topic_dead_letters_job, images.IMAGE_TOPIC_DEAD_LETTERS_SQL),
    (images.images_current_state_job, images.IMAGES_CURRENT_STATE_SQL),
    (images.image_rollup_upserts_job, images.IMAGE_ROLLUP_UPSERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, oracle, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), oracle(folder), sql)


def test_bad_frames_become_dead_letters(spark):
    # Frames made up for the test: a good change, a truncated frame, a non-JSON frame, an unknown
    # op, a frame without seq, a tombstone, text after the object, two joined frames, an array,
    # a good change with a field of another type, brackets after the object, white space around it, and no object.
    good = '{"op":"c","before":null,"after":{"ImageId":"A","OrderId":"o","Priority":1,"Url":"u"},"ts_ms":1,"seq":5}'
    frames = [
        (0, 1, "A", good),
        (0, 2, "B", '{"op":"u","before":{"ImageId":"B"'),
        (0, 3, "C", "#binary#"),
        (0, 4, "D", '{"op":"x","seq":7}'),
        (0, 5, "E", '{"op":"d","before":{"ImageId":"E"}}'),
        (0, 6, "A", None),
        (0, 7, "A", good + " trailing"),
        (0, 8, "A", good + good),
        (0, 9, "A", f"[{good}]"),
        (0, 10, "A", f"{good},{good}"),
        (0, 11, "A", good.replace('"Priority":1', '"Priority":"high"')),
        (0, 12, "A", good + "]"),
        (0, 13, "A", good + "] x"),
        (0, 14, "A", good + "],[1]"),
        (0, 15, "A", good + "], " + good),
        (0, 16, "A", f" {good}\n"),
        (0, 17, "A", "null"),
    ]
    topic = spark.createDataFrame(
        [(p, o, k, v, None) for p, o, k, v in frames],
        "msg_partition int, msg_offset bigint, msg_key string, msg_value string, msg_ts timestamp",
    )
    classified = images.classify_frames(topic)
    assert sorted(r.msg_offset for r in images.parsed_changes(classified).collect()) == [1, 11, 16]
    assert sorted(r.msg_offset for r in images.dead_letters(classified).collect()) == [2, 3, 4, 5, 7, 8, 9, 10, 12, 13, 14, 15, 17]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_delivery_stats(spark, oracle, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(
        images.image_topic_delivery_stats_job(spark, folder), oracle(folder), images.IMAGE_TOPIC_DELIVERY_STATS_SQL
    )
