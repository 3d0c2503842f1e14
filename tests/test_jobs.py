"""Job tests on a simulated study, covering ground truth, output files and restarts."""

from pathlib import Path

import pytest
from exospark.plans.outputs import RunFolder
from exospark.plans.study import StudySettings
from exospark.sources.delimited import read_table
from exospark.sources.packed import read_packed
from exospark.sources.sam import write_sam
from exospark.sources.stores import Region, load_alignments, load_table, scan_regions
from exospark.sources.vcf import read_cohort_vcf, write_sample_vcfs
from tests.builders import genome, pairs
from tests.comparison import rows
from tests.simulation import SimulatedStudy


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    return SimulatedStudy(spark, tmp_path_factory.mktemp("delivery"))


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("output")


def get_marker_mtimes(output: Path) -> dict[str, int]:
    markers = output.glob("*/*/_FINISHED")
    return {
        str(marker.parent.relative_to(output)): marker.stat().st_mtime_ns
        for marker in markers
    }


def test_output_is_rebuilt_after_failure_or_settings_or_input_change(spark, tmp_path):
    source, builds = tmp_path / "input.txt", []
    source.write_text("one")

    def run_job(settings, value_expr="1"):
        with RunFolder(spark, str(tmp_path / "out"), [str(source)], settings) as folder:
            folder.table(
                "result",
                lambda: builds.append(settings)
                or spark.sql(f"SELECT {value_expr} AS value"),
            )

    with pytest.raises(Exception, match="stopped for the test"):
        run_job("a", "int(raise_error('stopped for the test'))")
    for settings in "aabb":
        run_job(settings)
    source.write_text("another")
    run_job("b")
    assert builds == list("aabb")
