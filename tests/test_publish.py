"""Published result files hold the lines that are reported, in key order."""

import glob
import os

from linetally.plans.publish import ANALYSES, publish_result_files


def test_each_result_is_one_sorted_file(spark, sf0001, scratch):
    output = os.path.join(scratch, "published")
    for _ in range(2):
        rows = publish_result_files(spark, sf0001, output).collect()
    for analysis, key, value in ANALYSES:
        files = glob.glob(os.path.join(output, analysis.__name__, "part-*"))
        assert len(files) == 1
        with open(files[0], encoding="utf-8", newline="") as file:
            lines = file.read().split("\n")[:-1]
        own = sorted((r for r in rows if r.job == analysis.__name__), key=lambda r: r.line_no)
        assert [r.line_no for r in own] == list(range(1, len(lines) + 1))
        for row, line in zip(own, lines):
            found_key, found_value = line.rsplit("\t", 1)
            assert found_key == row.result_key and abs(float(found_value) - row.value) < 1e-6
        keys = [int(r.result_key) if key == "vertex" else r.result_key.encode() for r in own]
        assert keys == sorted(set(keys))
        assert {r.result_key for r in own} == {str(r[key]) for r in analysis(spark, sf0001).collect()}
