"""Check plans on small synthetic inputs against hand-computed results."""

import math

import pytest

from genelean.analysis import exploration, rankings
from genelean.sources.stored import Warehouse
from tests.helpers import PLANS, assert_same_rows, collect_tuples, write_tables
from tests.odd_tables import at


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a plan on input tables passed as keyword arguments."""
    return lambda name, *args, **tables: PLANS[name](
        spark, write_tables(tmp_path, tables), *args
    )


def gene(entrez_id, symbol=None, aliases=None, chromosome=None, replaced_by=None):
    return (
        entrez_id,
        symbol,
        aliases,
        "coding",
        {"chromosome": chromosome},
        None,
        replaced_by,
    )


def make_delivery_tables(kind, *files):
    """Build file and line tables for one path from (modified_hour, *lines) in arrival order."""
    entries = list(enumerate(files, 1))
    return {
        "source_files": [
            (n, kind, "a.csv", at(file[0]), at(n), file[1]) for n, file in entries
        ],
        f"{kind}_lines": [
            (n, *line) for n, (_, _, *body) in entries for line in enumerate(body, 2)
        ],
    }


@pytest.mark.parametrize("partitions", [1, 2, 3, 7])
def test_constant_genes_tie_exactly_and_sort_by_symbol(frame, partitions):
    rows = [
        (f"M-{n}", symbol, "", x)
        for n in range(3)
        for symbol, x in (("A", -0.5), ("B", 0.1))
    ]
    rows += [(f"M-{n}", "C", "", 0.1) for n in range(6)]
    effects = frame("gene_effects", rows).repartition(partitions)
    metadata = frame("model_metadata", [(f"M-{n}", "", "Lung") for n in range(6)])
    expected = [(1, "A", -0.5), (2, "B", 0.1), (3, "C", 0.1)]
    per_model = rankings.top_genes_per_model(effects).where("model_id = 'M-0'")
    assert sorted(collect_tuples(per_model.drop("model_id", "cell_score"))) == expected
    per_lineage = rankings.top_genes_per_lineage(effects, metadata)
    assert (
        sorted(collect_tuples(per_lineage.drop("lineage", "model_count"))) == expected
    )
    assert collect_tuples(exploration.top_essential_genes(effects)) == expected


def test_mean_of_opposite_infinities_is_nan(run):
    scores = [("M", "A", "", math.inf), ("M", "A", "", -math.inf), ("M", "B", "", None)]
    expected = [("A", 2, 2, math.nan), ("B", 1, 0, None)]
    assert_same_rows(run("mean_by_gene", gene_effects=scores), expected)


def test_changed_files_detects_changes_and_persists_cursors(run, warehouse):
    events = [("a", 1, 5), ("a", 2, 5), ("a", 3, None), ("a", 4, 2), ("a", 4, 5)]
    events += [(None, 5, 9), ("b", 0, 1)]
    polls = [
        (n, path, at(hour), time and at(time))
        for n, (path, hour, time) in enumerate(events)
    ]
    changes = run("changed_files", warehouse.path, file_polls=reversed(polls))
    expected = [
        (0, None, "first"),
        (3, at(5), "older"),
        (4, at(2), "newer"),
        (6, None, "first"),
    ]
    assert_same_rows(
        changes.select("poll_id", "previous_modified_at", "change_kind"), expected
    )
    assert_same_rows(
        warehouse.table("file_cursors").read(), [("a", at(5)), ("b", at(1))]
    )


def test_exploration_returns_report_and_persists_density_curve(spark, run, tmp_path):
    scores = [("M", "A", "", -1.0), ("M", "B", "", 1.0), ("M", None, "", None)]
    report = run("score_exploration_report", f"{tmp_path}/out", gene_effects=scores)
    bins = [("histogram", 1, None, 1.0), ("histogram", 2, None, 1.0)]
    genes = [
        ("top_gene", 1, "A", -1.0),
        ("top_gene", 2, "B", 1.0),
        ("top_gene", 3, None, None),
    ]
    assert_same_rows(report, [("row_count", 1, None, 3.0), *bins, *genes])

    curve = sorted(
        collect_tuples(
            Warehouse(spark, f"{tmp_path}/out").table("score_density").read()
        )
    )
    bandwidth = 2**0.5 * 2**-0.2
    edge_density = (1 + math.exp(-2 / bandwidth**2)) / 2 / bandwidth / math.tau**0.5
    assert len(curve) == 200
    assert_same_rows(
        [curve[0], curve[-1]], [(0, -1.0, edge_density), (199, 1.0, edge_density)]
    )


def test_check_control_genes(run):
    scores = [
        ("A", -0.5),
        ("A", -1.5),
        ("A", None),
        ("B", -0.9),
        ("C", math.nan),
        ("d", -2.0),
    ]
    controls = [(symbol, "essential") for symbol in "AABCD"] + [
        ("B", "nonessential"),
        ("E", ""),
    ]
    effects = [(None, symbol, "", score) for symbol, score in scores]
    assert_same_rows(
        run("check_control_genes", gene_effects=effects, control_genes=controls),
        [
            ("A", 2, -1.0, True),
            ("B", 1, -0.9, False),
            ("C", 1, math.nan, False),
            ("D", 0, None, False),
        ],
    )


def test_check_no_null_symbols(run):
    effects = [("M", symbol, "", None) for symbol in ("A", "", " ", None, None)]
    assert collect_tuples(run("check_no_null_symbols", gene_effects=effects)) == [
        (5, 2, False)
    ]
    assert collect_tuples(run("check_no_null_symbols", gene_effects=effects[:3])) == [
        (3, 0, True)
    ]


def test_annotate_genes(run):
    catalogue = [
        gene("1", "ONE", chromosome="7"),
        gene("2", "OLD", replaced_by="1"),
        gene("", "X"),
    ]
    effects = [
        ("M", "ONE", entrez_id, 0.0) for entrez_id in ("1", "1", "2", "01", "", None)
    ]
    result = run("annotate_genes", gene_effects=effects, gene_annotations=catalogue)
    expected = [("1", True, "ONE", "coding", "7")] * 2 + [
        ("2", True, "OLD", "coding", None)
    ]
    expected += [(entrez_id, False, None, None, None) for entrez_id in ("01", "", None)]
    assert_same_rows(
        result.drop("model_id", "gene_symbol", "dependency_score"), expected
    )


def test_release_cell_diff(run):
    later = 9, ",A (1),B (3)", "M-1,7,7", "M-1,1.0,2", "M-2,4,NA", "M-2,junk,0", ",8,8"
    earlier = 5, ",A (1),B (2)", "M-1,1,2", "M-2,3,"
    assert_same_rows(
        run("release_cell_diff", **make_delivery_tables("matrix", later, earlier)),
        [
            (1, "M-1", "B (2)", "removed", 2.0, None),
            (1, "M-1", "B (3)", "added", None, 2.0),
            (1, "M-2", "A (1)", "changed", 3.0, 4.0),
        ],
    )


@pytest.mark.parametrize("copies", [1, 10])
def test_release_score_drift(run, as_if_large, copies):
    earlier = 1, ",A,B,C", *["M,1,5,0", "M,2,5,0", "M,3,5,0", "M,4,,0"] * copies
    later = 2, ",B,A,C", *["M,5,3,", "M,5,6,NA"] * copies
    assert_same_rows(
        run("release_score_drift", **make_delivery_tables("matrix", earlier, later)),
        [
            (2, "A", 4 * copies, 2 * copies, 2.5, 4.5, 0.5),
            (2, "B", 3 * copies, 2 * copies, 5.0, 5.0, 0.0),
        ],
    )


def test_model_label_history(run):
    header = "ModelID,OncotreeLineage"
    files = [
        (1, header, "M-1,Lung", "M-2,Skin"),
        (3, header, "M-1,Lung", "M-1,Bone", "M-2,Skin"),
        (2, "OncotreeLineage,ModelID", "Lung,M-1", "Eye,"),
    ]
    periods = run("model_label_history", **make_delivery_tables("metadata", *files))
    assert_same_rows(
        periods.drop("oncotree_primary_disease", "oncotree_subtype"),
        [
            ("M-1", 1, "Lung", at(1), at(3)),
            ("M-1", 2, "Bone", at(3), None),
            ("M-2", 1, "Skin", at(1), at(2)),
            ("M-2", 2, "Skin", at(3), None),
        ],
    )


def test_screen_quality(run):
    controls = [(s, "essential") for s in "EX"] + [(s, "nonessential") for s in "NX"]
    scores = [
        ("E", -2.0),
        ("E", 0.0),
        ("N", 0.0),
        ("N", 1.0),
        ("N", -1.0),
        ("X", 9.0),
        ("E", None),
    ]
    effects = [("M-1", symbol, "", x) for symbol, x in [*scores, ("N", math.inf)]]
    effects += [("M-2", "E", "", -1.0), (None, "E", "", 0.0)]
    assert_same_rows(
        run("screen_quality", gene_effects=effects, control_genes=controls),
        [
            ("M-1", 8, 0.25, 2, 3, -1.0, 0.0, 4.5 / 6),
            ("M-2", 1, 0.0, 1, 0, -1.0, None, None),
        ],
    )


def test_disease_rollup(run):
    metadata = [("M-1", "", "Lung", "A", "x"), ("M-1", "", "Lung", "A", "y")]
    effects = [
        ("M-1", "G", "", -1.0),
        ("M-2", "G", "", 2.0),
        ("M-2", "G", "", math.nan),
    ]
    assert_same_rows(
        run("disease_rollup", gene_effects=effects, model_metadata=metadata).drop(
            "gene_symbol"
        ),
        [
            (0, None, None, None, 3, 2, 2, 0.0),
            (1, "Lung", None, None, 2, 1, 2, -1.0),
            (2, "Lung", "A", None, 2, 1, 2, -1.0),
            *((3, "Lung", "A", subtype, 1, 1, 1, -1.0) for subtype in "xy"),
            *((depth, None, None, None, 1, 1, 0, 2.0) for depth in (1, 2, 3)),
        ],
    )


def test_resolve_gene_aliases(run):
    catalogue = [gene("1", "A", ["B", "C", "c", "D"]), gene("2", "B", ["D"])]
    result = run(
        "resolve_gene_aliases",
        gene_annotations=[*catalogue, gene("3", "E", replaced_by="1")],
        gene_effects=[("M", symbol, "", 0.0) for symbol in ("B", "D", "E", None)],
        drug_interactions=[(1, "drug", " c ")],
        mutation_calls=[("M", "model", None, "B")],
    )
    assert_same_rows(
        result,
        [
            ("B", 2, "symbol", 1, "2", "B"),
            (" c ", 1, "alias", 1, "1", "A"),
            ("D", 1, "alias", 2, None, None),
            ("E", 1, "none", 0, None, None),
        ],
    )


def test_resolve_retired_gene_ids(run):
    successors = {"1": None, "2": "1", "3": "2", "4": "4", "5": "4", "6": "99"}
    result = run(
        "resolve_retired_gene_ids",
        gene_annotations=[
            gene(old, replaced_by=new) for old, new in successors.items()
        ],
        gene_effects=[
            ("M", "G", entrez_id, None) for entrez_id in ("3", "3", "7", "", None)
        ],
    )
    resolved = [("1", 0, "current", "1", 0), ("2", 0, "replaced", "1", 1)]
    resolved.append(("3", 2, "replaced", "1", 2))
    unresolved = [
        ("4", 0, "loop"),
        ("5", 0, "loop"),
        ("6", 0, "unknown"),
        ("7", 1, "unknown"),
    ]
    assert_same_rows(result, resolved + [(*row, None, None) for row in unresolved])
