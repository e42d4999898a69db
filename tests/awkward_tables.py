"""Small synthetic input tables covering edge cases: ties, missing values, skewed keys and malformed text."""

import random
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from brinelab.study import EXPANDED_DESCRIPTORS, FINAL_FEATURES

MISSING_VALUES = [None, nan, inf, -inf]
START = datetime(2024, 3, 9, 23, 59, 59, 999999, UTC)
INT32_COLUMNS = "line_no rotb hbd hba ring_count heavy_atoms split_no epoch n_features survived pclass sib_sp parch".split()
TREE_NODE_TYPE = pa.struct(
    {
        "feature": pa.string(),
        "threshold": pa.float64(),
        "low": pa.int32(),
        "high": pa.int32(),
        "estimate": pa.float64(),
    }
)
COLUMN_TYPES = {
    **dict.fromkeys(INT32_COLUMNS, pa.int32()),
    "hidden": pa.list_(pa.int32()),
    "nodes": pa.list_(TREE_NODE_TYPE),
}
COLUMN_TYPES |= {"embedding": pa.list_(pa.float32()), "label": pa.int32()}

EDGE_CASE_TEXTS = [
    "a\r\nb",
    "a\rb",
    "\n",
    " x ",
    '"',
    '""',
    'a",\n"b',
    "\\",
    'a\\"',
    "#x",
    "﻿a",
    "α😀",
    "",
    " ",
    None,
    "x" * 9000,
]
STRUCTURES = [
    *(
        "CCO",
        " CCO  ",
        "OCC",
        "c1ccccc1O",
        "C1=CC=CC=C1",
        "CC(=O)NC",
        "[13CH3]Cl",
        "C[Tc]",
        "CN=[N+]=[N-]",
    ),
    *(
        "[Ca+2].[Cl-].[Cl-]",
        "[Sc+3]",
        "O",
        "[H][H]",
        "C1CC",
        "C(C",
        "cC",
        "C(C)(C)(C)(C)C",
        "CCO\n",
        "",
        "  ",
        None,
    ),
]


def write_table(data_dir, name: str, rows: list[dict], file_name: str = "") -> None:
    """Write rows to ``<name>.parquet``, or to ``<name>.parquet/<file_name>`` if a file name is given."""
    path = Path(data_dir, f"{name}.parquet", file_name)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(
            {
                key: pa.array([row[key] for row in rows], COLUMN_TYPES.get(key))
                for key in rows[0]
            }
        ),
        path,
    )


def write_edge_case_tables(data_dir) -> None:
    for build_rows in TABLES:
        write_table(
            data_dir,
            build_rows.__name__,
            build_rows(random.Random(build_rows.__name__)),
        )


def _maybe_missing(rng, value, missing_rate=0.1):
    return (
        rng.choice(MISSING_VALUES if isinstance(value, float) else [None])
        if rng.random() < missing_rate
        else value
    )


def _random_smiles(rng):
    chain = (
        rng.choice(["", "O", "Cl", "c1ccccc1"])
        + "C" * rng.randint(1, 12)
        + rng.choice(["", "N", "C(=O)O"])
    )
    return rng.choice([chain, rng.choice(STRUCTURES), "CCO"])


def narrow_compounds(rng):
    return [
        {
            "row_id": 5 * i - 20,
            "compound_name": rng.choice(EDGE_CASE_TEXTS),
            "smiles": _random_smiles(rng),
            "measured_log_s": _maybe_missing(rng, rng.gauss(-3, 2)),
            "baseline_log_s": _maybe_missing(rng, rng.gauss(-3, 2)),
        }
        for i in range(150)
    ]


def wide_compounds(rng):
    return [
        {
            "row_id": i,
            "record_id": rng.choice([7, rng.randrange(60), rng.randrange(60)]),
            "lab": rng.choice(EDGE_CASE_TEXTS),
            "compound_name": rng.choice(EDGE_CASE_TEXTS),
            "smiles": _random_smiles(rng),
            "solubility": _maybe_missing(
                rng, rng.choice([rng.gauss(-3, 2), 5e-324, 0.1 + 0.2])
            ),
            "revised_at": _maybe_missing(
                rng, START + timedelta(microseconds=rng.randrange(3)), 0.3
            ),
        }
        for i in range(240)
    ]


def upload_lines(rng):
    headers = [
        "SMILES,Solubility",
        '" Solubility ", SMILES ',
        "measured log(solubility:mol/L),SMILES,Solubility,SMILES",
        "smiles,Solubility",
        '"SMILES,Solubility',
        '"SMILES" ,Solubility',
        "",
        None,
    ]
    records = [
        *(
            "CCO,1.5",
            "-2e+3,CCO",
            '"C,""O""", .5 ',
            '"",""',
            ",",
            " , ",
            "CCO,5.",
            "CCO,1e999",
            "CCO,NaN",
            "CCO,1d",
        ),
        *(
            "CCO,٣",
            "CCO,0x1p3",
            'CCO,"1\n"',
            'C"O,1',
            '"CCO"x,1',
            '"CCO,1',
            "CCO",
            "1,C,x,N",
            "SMILES,Solubility",
            " ",
        ),
        *("", None, '"' + '""' * 50_000 + '",1'),
    ]
    rows = [
        {"file_id": file_id, "line_no": 1, "line_text": header}
        for file_id, header in enumerate(headers)
    ]
    for file_id in range(len(headers) + 1):
        rows += [
            {"file_id": file_id, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(records, 2)
        ]
    return rows + rows[::3]


def descriptors(rng):
    rows = []
    for i in range(330):
        is_hot_key = i % 3 == 0
        row_rng = random.Random(0) if is_hot_key else rng
        values = {
            name: (
                row_rng.randrange(8) if name in INT32_COLUMNS else row_rng.uniform(0, 6)
            )
            for name in EXPANDED_DESCRIPTORS
        }
        values["heavy_atoms"] = row_rng.choice([0, 20, 21, 200, 201])
        values["bertz_ct"] = row_rng.choice([0.0, 500.0, 700.0, 6001.0])
        values["molwt"] = 14.0 * values["heavy_atoms"] + row_rng.random()
        values["log_s"] = round(
            0.4 * values["hba"] - values["logp"] + rng.gauss(0, 0.3), 1
        )
        rows.append(
            {
                "row_id": 3 * i - 30,
                "dataset": "Other" if i == 1 else rng.choice(["narrow", "wide"]),
                "structure_id": 0 if is_hot_key else rng.randrange(150),
                "baseline_log_s": _maybe_missing(rng, -values["logp"], 0.5),
                **{
                    name: _maybe_missing(rng, value, 0.01)
                    for name, value in values.items()
                },
                "isotope_share": _maybe_missing(rng, 0.1),
            }
        )
    column_order = [
        "row_id",
        "dataset",
        "structure_id",
        "log_s",
        "baseline_log_s",
        *EXPANDED_DESCRIPTORS,
        "isotope_share",
    ]
    return [{name: row[name] for name in column_order} for row in rows]


def prediction_log(rng):
    rows = []
    for i in range(1500):
        model = (
            rng.choice(["RF", "RF", "MLP_ext", "MLP_ext", "rf", "exact", "flat", "Ω"])
            if i
            else "lonely"
        )
        y_exp = (
            -0.1
            if model in ("exact", "flat")
            else rng.choice([-20.0, -10.0, -2.5, 0.0, 5.0, 5.5])
        )
        rows.append(
            {
                "log_id": i,
                "model": model,
                "train_set": rng.choice(
                    ["narrow", "wide" if model == "RF" else "narrow"]
                ),
                "test_set": rng.choice(["narrow", "wide"]),
                "split_no": rng.randrange(4),
                "row_id": rng.choice([-30, 3 * rng.randrange(20), rng.randrange(1000)]),
                "y_exp": _maybe_missing(rng, y_exp, 0.03) if i else y_exp,
                "y_pred": (
                    y_exp
                    if model in ("exact", "lonely")
                    else _maybe_missing(rng, y_exp + rng.randint(-4, 4) / 4)
                ),
                "logged_at": START
                + timedelta(days=rng.randrange(-9, 3), microseconds=rng.randrange(2)),
            }
        )
    return rows + rows[5::7]


def loss_curves(rng):
    rows = [
        {
            "run_id": rng.choice([0, rng.randrange(12)]),
            "model": rng.choice(["a", "A"]),
            "epoch": rng.randint(1, 30),
            "train_mse": _maybe_missing(rng, rng.random(), 0.4),
            "val_mse": _maybe_missing(rng, rng.randrange(6) / 10, 0.4),
        }
        for _ in range(300)
    ]
    return [
        *rows,
        {"run_id": 99, "model": "lost", "epoch": 3, "train_mse": None, "val_mse": nan},
    ]


def sweep_trials(rng):
    def random_curve():
        return _maybe_missing(
            rng,
            [
                _maybe_missing(rng, rng.randrange(4) / 4, 0.4)
                for _ in range(rng.randrange(5))
            ],
            0.2,
        )

    return [
        {
            "trial_id": 500 - i,
            "sweep_id": rng.choice([0, 1]) if i > 5 else i + 2,
            "n_features": 7,
            "hidden": rng.choice([[32, 16], [32, 16], [16, 32], [48], []]),
            "dropout": rng.choice([0.0, -0.0, 0.3]),
            "lr": rng.choice([0.002, 0.001]),
            "weight_decay": rng.choice([0.0, 0.00001]),
            "train_curve": random_curve(),
            "val_curve": random_curve(),
            "test_rmse": _maybe_missing(rng, rng.random(), 0.8),
        }
        for i in range(120)
    ]


def study_reports(rng):
    columns = {
        "metrics": [
            "model",
            "test_rmse",
            "test_r2",
            "train_rmse",
            "max_depth",
            "other",
            "test_rmse",
        ],
        "forest_impurity": ["descriptor", "gini_importance"],
        "forest_permutation": ["descriptor", "delta_rmse", "delta_rmse_std"],
        "network_permutation": ["descriptor", "delta_rmse_mean"],
    }
    labels = [
        "Tuned_RF",
        "Random Forest (Tuned)",
        " LinearRegression ",
        "LogP",
        "logp",
        "",
        "￿",
        "😀",
    ]
    numbers = ["0.5", " 0.5 ", "-1e-2", "+.25", "", "nan", "1e999", "1f", "1\t"]

    def random_csv(kind):
        names = rng.sample(columns[kind], len(columns[kind]))
        lines = [[rng.choice([name, name.upper(), f" {name} "]) for name in names]]
        for _ in range(rng.randrange(12)):
            fields = [
                rng.choice(labels if name == columns[kind][0] else numbers)
                for name in names
            ]
            lines.append(
                rng.choice(
                    [fields, fields, fields, fields[:-1], [*fields, "9"], [], [" "]]
                )
            )
        return rng.choice(["", "\n"]) + rng.choice(["\n", "\r\n"]).join(
            map(",".join, lines)
        )

    kinds = [rng.choice(list(columns)) for _ in range(200)]
    csv_texts = [rng.choice([None, "", *[random_csv(kind)] * 8]) for kind in kinds]
    return [
        {
            "file_id": i,
            "study_id": rng.randrange(25),
            "kind": kinds[i],
            "csv_text": csv_texts[i],
        }
        for i in range(200)
    ]


def saved_networks(rng):
    def random_layer(n_inputs, n_units):
        weights = [[rng.gauss(0, 0.5) for _ in range(n_inputs)] for _ in range(n_units)]
        return {"weights": weights, "biases": [rng.gauss(0, 1) for _ in range(n_units)]}

    return [
        {
            "model": model,
            "features": features,
            "means": [rng.random() for _ in features],
            "scales": [rng.uniform(20, 50) for _ in features],
            "layers": [random_layer(len(features), 5), random_layer(5, 1)],
        }
        for model, features in {
            "MLP_base": FINAL_FEATURES[::-1],
            "MLP_ext": EXPANDED_DESCRIPTORS,
        }.items()
    ]


def saved_trees(rng):
    def random_tree():
        root = {
            "feature": rng.choice(["rotb", "logp"]),
            "threshold": 3.0,
            "low": 4,
            "high": 1,
        }
        branch = {"feature": "bertz_ct", "threshold": 500.0, "low": 3, "high": 2}
        return [root, branch, *({"estimate": rng.gauss(0, 1)} for _ in range(3))]

    return [
        {"tree_id": i, "nodes": random_tree() if i else [{"estimate": -1.0}]}
        for i in range(6)
    ]


def passengers(rng):
    names = [
        "A, Mr. B",
        "A, Dr. Mrs. B",
        "A,Mr. B",
        "A, Doña. B",
        "A, the Countess. of",
        "A, dr. B",
        "A",
        "",
        None,
    ]
    classes = [rng.choice([1, 2, 4, None]) for _ in range(160)]
    return [
        {
            "passenger_id": i,
            "survived": rng.choice([0, 1, None]),
            "pclass": pclass,
            "full_name": rng.choice(names),
            "sex": rng.choice(["male", "Male", " male", None]),
            "age": _maybe_missing(rng, rng.randrange(9) / 2, 1 if pclass == 4 else 0.3),
            "sib_sp": 0,
            "parch": 1,
            "ticket": "T",
            "fare": _maybe_missing(rng, 7.25, 0.3),
            "cabin": rng.choice(["", " ", "C1", None]),
            "embarked": ["S", "C", None, None][i % 4],
        }
        for i, pclass in enumerate(classes)
    ]


def players(rng):
    return [
        {
            "player_id": 70 - i,
            "player_name": rng.choice(["Ana", "ana", "Aná", f"P{i}", f"P{i}", None]),
            "team": rng.choice(["A", "a", "B", "C", "￿", "😀", "Z", None]),
            "base_age": _maybe_missing(rng, 25.0, 0.3),
            "player_age": _maybe_missing(rng, rng.choice([25.0, 30.0]), 0.3),
            "base_fgm": _maybe_missing(
                rng, rng.choice([10.0, 10.5, rng.uniform(0, 20)]), 0.2
            ),
            "base_pts": _maybe_missing(rng, rng.choice([28.9, 28.0, 3.0]), 0.2),
        }
        for i in range(140)
    ]


def embeddings(rng):
    def random_vector():
        x = rng.gauss(0, 1)
        # Include highly correlated, constant, near-zero-variance and sparse features.
        values = [
            x,
            rng.gauss(-3 * x, 0.5),
            1e6 + 0.1,
            rng.gauss(0, 1e-9),
            float(rng.random() < 0.05),
            1e5 + x * x,
        ]
        return [_maybe_missing(rng, value, 0.02) for value in values]

    vectors = [
        *(random_vector() for _ in range(120)),
        *[[0.0, 0.0, 1e6 + 0.1, 0.0, 0.0, 1e5]] * 60,
    ]
    vectors += [None, [], [1.0, 2.0]] * len(vectors)
    return [
        {"vec_id": vec_id, "embedding": vector, "label": None}
        for vec_id, vector in enumerate(vectors)
    ]


TABLES = [
    *(
        narrow_compounds,
        wide_compounds,
        upload_lines,
        descriptors,
        prediction_log,
        loss_curves,
        sweep_trials,
    ),
    *(study_reports, saved_networks, saved_trees, passengers, players, embeddings),
]
