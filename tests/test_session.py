import pytest

from commerce_marts.session import INPUT_PER_PARTITION, SCANNED_PER_TASK, fit_shuffles

PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
TASK_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def session(spark):
    return spark.newSession()


def test_partitions_grow_with_the_input_and_never_shrink(session):
    fit_shuffles(session, 1000)
    assert session.conf.get(PARTITIONS, None) is None
    fit_shuffles(session, 600 * INPUT_PER_PARTITION)
    fit_shuffles(session, 300 * INPUT_PER_PARTITION)
    assert session.conf.get(PARTITIONS) == "600"


def test_a_task_size_set_by_the_user_stays(session):
    session.conf.set(TASK_SIZE, "8m")
    fit_shuffles(session, 1000)
    assert session.conf.get(TASK_SIZE) == "8m"


def test_a_task_reads_a_bounded_part_of_a_file(session):
    fit_shuffles(session, 1000)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == str(SCANNED_PER_TASK)
