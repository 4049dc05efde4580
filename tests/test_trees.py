"""Tests for strict parsing of configuration JSON at any depth. Malformed inputs are synthetic."""

import json

import pytest
from pyspark.sql.functions import regexp_replace, transform

from feedtally.operators.configurations import (
    leaf_matches,
    explode_mentioned_products,
    shadowed_names,
    tree_leaves,
)
from feedtally.operators.platforms import platform_links
from feedtally.operators.satisfiability import count_satisfiable_roots
from feedtally.queries.inputs import read_current_revisions
from feedtally.sources.tables import read_table
from tests.support import (
    make_leaf_node,
    name,
    make_nested_root,
    make_oversized_roots,
    rows,
)


def record(spark, *root_texts):
    return spark.createDataFrame(
        [("CVE-1", list(root_texts))], "cve_id string, nodes array<string>"
    )


def test_root_must_be_exactly_one_strictly_valid_json_value(spark):
    invalid = [
        *(
            "",
            " ",
            "{} x",
            "{}{}",
            "{},{}",
            "1 2",
            "{}]",
            '{},"0"]',
            "[{}",
            "NaN",
            "01",
            "1.",
        ),
        *(
            '{"a":1,}',
            "{'a':1}",
            "{a:1}",
            '"a\tb"',
            "{} // note",
            "\ufeff{}",
            '"open',
            "tru",
        ),
    ]
    valid = ["{}", " {}\r\n", "null", "7", '"text"', "[{}]", "1e999"]
    leaves_df = tree_leaves(record(spark, *valid, *invalid)).select("node_path")
    assert rows(leaves_df) == [(str(position),) for position in range(len(valid))]


def test_duplicate_json_keys_use_last_value(spark):
    text = '{"children":[{}],"children":0,"cpe_match":[{"cpe23Uri":"first","cpe23Uri":"last"}]}'
    assert rows(leaf_matches(record(spark, text)).select("node_path", "uri")) == [
        ("0", "last")
    ]


@pytest.mark.parametrize("levels", [1, 50, 497, 498, 499, 600, 20_000])
def test_traverses_and_evaluates_deep_trees(spark, levels):
    deep_tree_df = record(
        spark, make_nested_root(levels, make_leaf_node(name("portal")))
    )
    assert rows(tree_leaves(deep_tree_df)) == [
        ("CVE-1", "0" + ".0" * levels, levels, 1)
    ]
    dictionary_df = spark.createDataFrame([("portal",)], "product string")
    assert count_satisfiable_roots(deep_tree_df, dictionary_df).first().covered == (
        levels % 2 == 0
    )


def test_traverses_minimal_json_trees_to_full_depth(spark):
    texts = ['{"children":[' * levels + "0" + "]}" * levels for levels in range(40)]
    assert rows(tree_leaves(record(spark, *texts)).select("depth")) == list(
        zip(range(40))
    )


def test_parses_valid_roots_exceeding_json_parser_limits(spark):
    roots = make_oversized_roots() | {
        "plain": json.dumps(make_leaf_node(name("plain")))
    }
    products_df = explode_mentioned_products(record(spark, *roots.values()))
    assert rows(products_df.select("product")) == rows(zip(roots))


def test_skips_malformed_roots_exceeding_json_parser_limits(spark):
    malformed_roots = [
        root
        for text in make_oversized_roots().values()
        for root in (text[:-1], text + "]")
    ]
    assert tree_leaves(
        record(spark, *malformed_roots, make_nested_root(20_000, 0).replace("0", "NaN"))
    ).isEmpty()


def test_fallback_parsing_matches_native_parsing(spark, awkward_dir):
    def run_analyses(records_df):
        dictionary_df = read_table(spark, awkward_dir, "cpe_dictionary")
        jobs = tree_leaves, leaf_matches, shadowed_names, platform_links
        return [rows(job(records_df)) for job in jobs], rows(
            count_satisfiable_roots(records_df, dictionary_df)
        )

    def add_oversized_number(text):
        return regexp_replace(text, r'^\{"', '{"n":' + "9" * 1001 + ',"')

    baseline_df = read_current_revisions(spark, awkward_dir, "nodes")
    oversized_df = baseline_df.withColumn(
        "nodes", transform("nodes", add_oversized_number)
    )
    assert run_analyses(oversized_df) == run_analyses(baseline_df)


def test_evaluates_very_wide_tree(spark):
    children = [
        {"children": [make_leaf_node(name(number))], "negate": True}
        for number in range(30_000)
    ]
    wide_tree_df = record(
        spark,
        *(json.dumps({"operator": op, "children": children}) for op in ("AND", "OR")),
    )
    dictionary_df = spark.createDataFrame([("7",)], "product string")
    assert rows(count_satisfiable_roots(wide_tree_df, dictionary_df)) == [
        ("CVE-1", 2, 1, True)
    ]
