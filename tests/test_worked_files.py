"""Tests for config and result file jobs against hand-computed values."""

from pytest import approx

from loadlens.settings import REPORT_FILE
from tests.building import NOON


def reports(text_by_folder):
    return [
        (f"r/{folder}/{REPORT_FILE}", NOON, text)
        for folder, text in text_by_folder.items()
    ]


def test_lineage_weights_multiply_along_path_and_sum_across_paths(worked):
    rules = {
        "t1": "sum:s\nx\nx\navg.m",
        "t2": "avg:m\nsum.s\nx\ny\nsum.s",
        "t3": "ratio:r\nx",
    }
    files = [(f"d/f/{name}.txt", text) for name, text in rules.items()]
    assert worked("transform_lineage", config_files=files) == [
        *[("d/f/t1.txt", "avg.m", 1, 1), ("d/f/t1.txt", "x", 2, 1)],
        *[("d/f/t2.txt", "avg.m", 0.5, 2), ("d/f/t2.txt", "x", 1.25, 2)],
        ("d/f/t2.txt", "y", 0.25, 1),
    ]


def test_cells_are_aggregated_under_each_run_parameter(worked):
    files = {
        "#a:1#b:2#": "Host_alias,m,m\n7,1,99\n7,1,99\n7,None",
        "#a:1#": "m\n10,99\ninf",
    }
    assert worked("compare_run_parameters", result_files=reports(files)) == [
        ("a", "1", "m", 2, 3, approx(4), 1, 10),
        ("b", "2", "m", 1, 2, 1, 1, 1),
    ]


def test_infers_column_type_from_widest_cell_type(worked):
    text = 'i,"f,g",t,e\n-1,2,3,None\n\n+7,1e3, 4,null,x\n,5'
    actual = worked("report_column_types", result_files=reports({"d": text}))
    assert [row[1:] for row in actual] == [
        (1, "i", "integer", 1, 2, 0),
        (2, "f,g", "float", 0, 3, 0),
        (3, "t", "text", 1, 1, 1),
        (4, "e", "empty", 3, 0, 0),
    ]


def test_duplicate_key_keeps_first_position_and_last_value(worked):
    files = reports({"#a:1#:#a:2#b:3": "", "plain": ""})
    actual = [row[2:] for row in worked("run_attributes", result_files=files)]
    assert actual == [("", 2, ""), ("a", 1, "2")]


def test_layouts_are_compared_with_first_non_empty_report(worked):
    files = {"#a:0#": "", "#a:1#": "x,y\n1\n1\n1,2,3", "#a:2#": "y,x", "#b:3#": "x,X"}
    assert [
        row[1:] for row in worked("merge_layout_check", result_files=reports(files))
    ] == [
        ("empty", [], [], 0, 0),
        ("same", [], [], 2, 1),
        ("reordered", [], [], 0, 0),
        ("different", ["a", "y"], ["X", "b"], 0, 0),
    ]
