"""Small synthetic input tables covering known edge cases."""

from __future__ import annotations

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from tests.helpers import write_tables

MODELS = [f"M-{i:02d}" for i in range(56)] + ["", "m-01", 'M "x", y ', "M\nbreak"]
EDGE_CASE_SYMBOLS = [
    "VORQ1",
    "K4orq18",
    "k4ORQ18",
    "A,B",
    'Q"1',
    "RONβ",
    " pad ",
    "",
    "model_id",
]
GENES = [
    (symbol, str(n))
    for n, symbol in enumerate([f"G{n}" for n in range(21)] + EDGE_CASE_SYMBOLS)
]
LINEAGES = ["Lung", "Skin", "Bone"]
EDGE_CASE_SCORES = [None, math.nan, math.inf, -math.inf, -1.0, -1.03125, 0.0, -0.00001]


def at(hours: float) -> datetime:
    """Return the timestamp `hours` hours after 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def write(output_dir: Path) -> None:
    """Write all the input tables to `output_dir`."""
    rng = random.Random(7)
    files, matrix_lines, metadata_lines = _make_deliveries()
    tables = {
        "source_files": files,
        "matrix_lines": matrix_lines,
        "metadata_lines": metadata_lines,
        "gene_effects": _make_effects(rng),
        "model_metadata": _metadata(rng),
        "score_updates": score_updates(),
        "mutation_calls": _make_mutation_calls(rng),
        "gene_annotations": _make_annotations(rng),
        "drug_interactions": _make_drug_claims(rng),
        "control_genes": _make_controls(),
        "search_requests": search_requests(),
        "file_polls": _make_polls(rng),
    }
    write_tables(output_dir, tables)


def score_updates() -> list[tuple]:
    """Return a change feed with a hot key, tied timestamps, late rows, duplicates and null keys."""
    rng = random.Random(11)
    updates = []
    for update_id in rng.sample(range(10_000), 400):
        gene = rng.choice([*GENES[:4], ("G0", ""), (None, "1")])
        key = rng.choice([*MODELS[:5], "NEW", None]), *gene
        if update_id % 3 == 0:
            key = MODELS[0], *GENES[0]
        score = (
            rng.choice(EDGE_CASE_SCORES)
            if rng.random() < 0.2
            else round(rng.gauss(-1, 0.5), 6)
        )
        measured_hour = rng.randrange(120)
        published_at = at(measured_hour + rng.choice([0, 1, 24, 25, 900]))
        updates.append(
            (
                update_id,
                *key,
                score,
                rng.random() < 0.2,
                at(measured_hour),
                published_at,
            )
        )
    updates += rng.choices(updates, k=80)
    rng.shuffle(updates)
    return updates


def search_requests() -> list[tuple]:
    """Return search requests with extra whitespace, typos and wildcard characters."""
    terms = [
        "vorq1",
        "\tVORQ1\r\n",
        " vorq1　",
        "k4orq18",
        "ronβ",
        "G1",
        "g",
        "GX",
        "G111",
    ]
    terms += [
        "VORQ",
        "VROQ1",
        "XVORQ1",
        "G%",
        "G_",
        "'; --",
        "a,b",
        "pad",
        "G1 " * 200,
        "",
        " ",
        None,
    ]
    return [(i, term, at(i)) for i, term in enumerate(terms + ["Vorq1"] * 40)]


def _make_effects(rng: random.Random) -> list[tuple]:
    rows = []
    for model_idx, model in enumerate(MODELS + [MODELS[0]] * 30):
        factors = [rng.gauss(0, 0.4) for _ in range(4)]
        for gene_idx, gene in enumerate(GENES):
            score = factors[gene_idx % 4] + rng.gauss(-1.3 if gene_idx < 7 else 0, 0.2)
            score -= 1.2 * (gene_idx == 14 + model_idx % 3) + 4 * (rng.random() < 0.01)
            score = round(score * 8) / 8 if model_idx % 9 == 4 else round(score, 6)
            rows.append(
                (
                    model,
                    *gene,
                    rng.choice(EDGE_CASE_SCORES) if rng.random() < 0.06 else score,
                )
            )
        rows += [(model, "FLAT", "90", 0.1), (model, "NEVER", "91", None)]
        rows.append((model, "BY_LINEAGE", "92", -2.0 if model_idx % 3 == 0 else 0.5))
        rows += [
            (model, "HOT", "", round(rng.gauss(0, 1), 1))
            for _ in range(rng.choice([8, 16]))
        ]
        if model_idx % 4 == 0:
            rows += [
                (model, "G1", "77", round(rng.gauss(0, 1), 6)),
                (model, "OLD3", "3", -0.5),
            ]
    rows += [
        (None, "G0", "0", -9.0),
        ("M-02", None, "0", -8.0),
        ("M-03", "VORQ1", None, -7.0),
    ]
    rows += [
        (None, None, None, None),
        ("ALL-NULL", "G0", "0", None),
        ("M-04", "ONCE", "93", 0.3),
    ]
    return rows + rng.sample([row for row in rows if row[1] != "HOT"], 60)


def _metadata(rng: random.Random) -> list[tuple]:
    labels = [
        (
            model,
            LINEAGES[model_idx % 3],
            rng.choice(["A", "B", None]),
            rng.choice(["x", "y", None]),
        )
        for model_idx, model in enumerate(MODELS)
        if model_idx % 11 != 10
    ]
    labels += [
        labels[0],
        labels[1],
        ("M-02", "Bone", "C", "z"),
        ("M-03", "lung", "A", None),
    ]
    labels += [
        ("M-04", None, None, None),
        ("M-10", None, "A", "x"),
        ("M-21", "Eye", None, None),
    ]
    labels += [
        (None, "Lung", "A", "x"),
        (None, None, None, None),
        ("UNSCORED", "Lung", "A", "x"),
    ]
    return [
        (model, "line", *rest, 50, "Female", 30.5, date(2001, 2, 3), "")
        for model, *rest in labels
    ]


def _make_mutation_calls(rng: random.Random) -> list[tuple]:
    variant_classes = ["missense", "missense", "nonsense", "silent", None]
    genes = ["G0", "G0", "G1", "G2", "G14", "OTHER", None]
    calls = [
        (model, "model", None, rng.choice(genes), rng.choice(variant_classes), 0.5)
        for model in MODELS[:-6]
        for _ in range(rng.randrange(1, 5))
    ]
    calls += [(model, "model", None, "EVERY", "splice", 0.5) for model in MODELS[:-6]]
    calls += [(model, "model", None, "LUNG", "splice", 0.5) for model in MODELS[:-6:3]]
    cohorts = [*LINEAGES, "lung", None]
    return calls + [
        (
            f"T-{rng.randrange(25)}",
            "tumor",
            rng.choice(cohorts),
            rng.choice(genes),
            variant_class,
            None,
        )
        for variant_class in variant_classes * 30
    ]


def _make_annotations(rng: random.Random) -> list[tuple]:
    rows = []
    for i, (symbol, entrez_id) in enumerate(
        GENES[:-2] + [("EMPTY", ""), ("FLAT", "90")]
    ):
        locus = {
            "chromosome": str(i % 2),
            "arm": "q" if i % 7 == 0 else "p",
            "start_bp": 1,
        }
        locus = {3: None, 4: {**locus, "arm": None}}.get(i, locus)
        pathways = [f"P{i % 4}", *rng.choices(["WIDE", "WIDE", "RARE", None], k=2)]
        aliases = rng.choice(
            [None, [], ["SHARED", None, " "], [f"old{i} ", "G2", symbol]]
        )
        rows.append(
            (entrez_id, symbol, aliases, "coding", locus, None if i == 9 else pathways)
        )
    successors = {
        "77": "1",
        "500": "500",
        "501": "502",
        "502": "501",
        "503": "501",
        "504": "gone",
    }
    successors |= {
        "505": "504",
        "506": "",
        **{str(n): str(n + 1) for n in range(600, 640)},
    }
    rows.append(("640", "g1", ["OLD3"], None, None, []))
    retired = [
        (old, "G5", None, None, None, None, new) for old, new in successors.items()
    ]
    return rows + retired


def _make_drug_claims(rng: random.Random) -> list[tuple]:
    symbols = [
        "G0",
        "g0 ",
        "G1",
        " g2",
        "G3",
        "G14",
        "vorq1",
        "PAD",
        "k4orq18",
        "",
        " ",
        None,
    ]
    return [
        (
            rng.randrange(9),
            "drug",
            rng.choice(symbols),
            None,
            rng.choice([True, False, None]),
            "list",
        )
        for _ in range(70)
    ]


def _make_controls() -> list[tuple]:
    rows = [(f"G{n}", "essential" if n < 7 else "nonessential") for n in range(14)]
    edge_cases = ["G0", "G13", "g1", "ABSENT", "NEVER"]
    return (
        rows
        + [(symbol, "essential") for symbol in edge_cases]
        + [("HOT", "nonessential"), ("G2", "?")]
    )


def _make_polls(rng: random.Random) -> list[tuple]:
    timestamps = [None, at(1), at(2), at(2), at(2), at(3)]
    paths = ["hot.csv", "hot.csv", "hot.csv", "HOT.csv", "", None]
    return [
        (poll_id, rng.choice(paths), at(rng.randrange(60)), rng.choice(timestamps))
        for poll_id in rng.sample(range(1000), 200)
    ]


def _make_deliveries() -> tuple[list[tuple], list[tuple], list[tuple]]:
    wide_header = ',AAA (1),"B,B (22)",aaa (1),CTRL,E.1 (alt) (55),D (Unknown),AAA (1),,"Q""\'` (٣)"'
    valid_lines = [
        "M-01,-1.5,.25,+1.,-4.10e-04,NA,,7,8,9",
        '"M,""2""","1","","NA",1E2,0,-0,1,2,3\r',
    ]
    valid_lines += [
        ",1,2,3,4,5,6,7,8,9",
        '"",1,2,3,4,5,6,7,8,9',
        "M-01,9,8,7,6,5,4,,2,1",
        "M-00" + "," * 9,
    ]
    # Deliberately malformed lines.
    invalid_lines = [
        "",
        "M-9,1,2",
        "M-9" + ",1" * 10,
        'M-9,"1,2,3,4,5,6,7,8,9',
        'M"9' + ",1" * 9,
    ]
    invalid_lines += [
        f"M-01,1,2,{text},4,x,6,7,8,9"
        for text in (" 1", "na", "NaN", "1e", ".", '"1,""5"', "1d")
    ]
    invalid_lines += ["M-9" + ",1" * 9 + "\r\r", '"M-9" ' + ",1" * 9]

    base_header = "ModelID,OncotreeLineage,OncotreePrimaryDisease,OncotreeSubtype"
    full_header = f"{base_header},Age,DerivedOn,Notes,Big,Flag,Ratio"
    initial_lines = [
        'M-00,Lung,A,"x, ""y""",61,2020-02-29,,3000000000,TRUE,1',
        "M-01,Skin,,,-7,,n,1,false,.5",
    ]
    initial_lines += [
        "",
        'M-05,"open',
        "007,Bone",
        ",Lung,A,x",
        "M-02,Lung,A,x,+5,,,,,1e3,surplus\r",
    ]
    latest_lines = [
        "Lung,M-00,A,old,x,2021-02-30,1.50,7,2",
        "Skin,M-01,,,2147483648,2021-03-01,2",
        "Eye,M-01",
    ]
    latest_lines += [
        "Bone,007,,,12,,3",
        "Bone,007,,,12,,3",
        ",,,,",
        '"Lung","M,""2""",,,3.5',
    ]
    reordered_header = "OncotreeLineage,ModelID,OncotreePrimaryDisease,age,Age,DerivedOn,Notes,Age,,a.`b`"

    # Fields: file kind, path, modification hour, arrival hour, header, data lines.
    deliveries = [
        ("matrix", "a.csv", 1, 1, wide_header, valid_lines[:2] + invalid_lines),
        (
            "matrix",
            "a.csv",
            5,
            5,
            wide_header + "\r",
            valid_lines + invalid_lines + valid_lines[:1],
        ),
        ("matrix", "a.csv", 5, 6, wide_header, valid_lines[1:]),
        (
            "matrix",
            "a.csv",
            3,
            7,
            "ModelID,AAA (1),NEW (2)",
            ["M-01,7.0,1", "M-03,NA,2"],
        ),
        ("matrix", "a.csv", 3, 7, "ModelID,AAA (1)", ["M-01,1"]),
        (
            "matrix",
            "b.csv",
            1,
            1,
            ",AAA (1)",
            [f"M-{n % 40:02d},{n % 13 / 4}" for n in range(90)],
        ),
        (
            "matrix",
            "b.csv",
            2,
            2,
            ",AAA (1)",
            [f"M-{n % 45:02d},{n / 50}" for n in range(120)],
        ),
        ("matrix", "emptied.csv", 1, 1, ",AAA (1)", ["M-01,1"]),
        ("matrix", "emptied.csv", 2, 2, ",AAA (1)", []),
        ("matrix", "broken.csv", 1, 1, ',"AAA (1)', ["M-01,1"]),
        ("matrix", "ids.csv", 1, 1, "", ["M-01", ""]),
        ("metadata", "models.csv", 1, 1, full_header, initial_lines),
        (
            "metadata",
            "models.csv",
            2,
            2,
            base_header.upper() + ",modelid\r",
            ["M-00,Lung,A,x,1"],
        ),
        (
            "metadata",
            "models.csv",
            4,
            3,
            full_header,
            [*initial_lines, "M-01,Skin,B,,old"],
        ),
        ("metadata", "models.csv", 3, 4, full_header, initial_lines),
        ("metadata", "models.csv", 9, 5, reordered_header, latest_lines),
        ("metadata", "models.csv", 0, 6, 'Model"ID', ["M-00"]),
        ("metadata", "other/models.csv", 6, 1, base_header, []),
    ]
    files = []
    lines = {"matrix": [(99, 2, "M-01,1")], "metadata": [(1, 2, "M-01")]}
    for file_id, (kind, path, modified, arrived, header, data_lines) in enumerate(
        deliveries, start=1
    ):
        files.append((file_id, kind, path, at(modified), at(arrived), header))
        lines[kind] += [
            (file_id, line_no, text) for line_no, text in enumerate(data_lines, start=2)
        ]
    return files, lines["matrix"], lines["metadata"]
