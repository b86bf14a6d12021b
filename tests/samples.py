"""Builders for small test tables. All respondents, answers and corrupt lines are synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from counterweight.plans.questionnaire import (
    ANSWERS,
    CATEGORICAL,
    KEY,
    LAYOUT,
    NUMERIC,
    SCHEMA,
    STATE,
    TARGET,
)

Record = dict[str, Any]

_LONG = pa.int64()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_RESPONSE = {field.name: field.type for field in to_arrow_schema(SCHEMA)}
_NUMBERS = [name for name in ANSWERS if _RESPONSE[name] != _TEXT]
_COLUMNS = {
    "survey_responses": _RESPONSE,
    "survey_feed": {
        "message_id": _LONG,
        KEY: _LONG,
        "answered_at": _TIME,
        "received_at": _TIME,
    }
    | _RESPONSE,
    "survey_csv_lines": {
        "line_id": _LONG,
        "file_id": _LONG,
        "line_no": _LONG,
        "line_text": _TEXT,
    },
    "scored_cases": {"case_id": _LONG}
    | dict.fromkeys(["model_name", "data_split", STATE, "sex", "age_category"], _TEXT)
    | {"label": _DOUBLE, "prediction": _DOUBLE, "probability": pa.list_(_DOUBLE)},
    "recode_rules": {"rule_id": _LONG}
    | dict.fromkeys(["column_name", "old_value", "new_value"], _TEXT),
    "survey_codebook": {"column_name": _TEXT, "answers": pa.list_(_TEXT)}
    | {"min_value": _DOUBLE, "max_value": _DOUBLE},
    "saved_model_terms": {"term_id": _LONG, "model_name": _TEXT, "term": _TEXT}
    | {"coefficient": _DOUBLE, "answers": pa.list_(_TEXT)}
    | {"scale_min": _DOUBLE, "scale_max": _DOUBLE},
}

HEADER = ",".join(SCHEMA.names)

# Strings that expose quoting, concatenation and sorting bugs. The last two sort differently by
# code point than by UTF-16 code unit.
EDGE_CASE_TEXTS = [
    "",
    " No",
    "yes",
    "No ",
    "it's",
    'a "b", c',
    "a\\",
    "${x}",
    "a\x1fb",
    "～",
    "😀",
]

# The first two rules would chain if a value were replaced twice; the last matches nothing.
RULES = [
    ("general_health", "Poor", "Fair"),
    ("general_health", "Fair", "Good"),
    ("covid_pos", "Home test", "Yes"),
    ("sex", "Never given", "Nor this"),
]


def write_tables(data_dir: Path, **tables: Sequence[Mapping[str, Any]]) -> str:
    """Write all tables as Parquet. Lookup tables have default rows; the rest default to empty."""
    tables = {
        "recode_rules": recode_rules(),
        "survey_codebook": codebook(),
        "saved_model_terms": saved_model_terms(),
    } | tables
    for name, columns in _COLUMNS.items():
        table = pa.Table.from_pylist(list(tables.get(name, [])), pa.schema(columns))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_edge_case_tables(data_dir: Path) -> str:
    """Write tables with many ties, hot keys, missing values and invalid values."""
    responses = edge_case_responses(random.Random(1), range(1, 901))
    return write_tables(
        data_dir,
        survey_responses=responses,
        survey_feed=edge_case_feed(),
        survey_csv_lines=edge_case_csv_lines(),
        scored_cases=edge_case_score_log(),
    )


def make_response(response_id: int | None, **answers: Any) -> Record:
    """Build a complete response from "No" and numeric defaults, overridden by ``answers``."""
    numeric_defaults = dict(zip(_NUMBERS, [0.0, 0.0, 7, 1.7, 25.0, 72.0], strict=True))
    return (
        {KEY: response_id} | dict.fromkeys(ANSWERS, "No") | numeric_defaults | answers
    )


def make_realistic_response(rng: random.Random, response_id: int) -> Record:
    """Build a complete response whose target is rarely positive and depends on angina and BMI."""
    record = make_response(response_id) | {
        name: rng.choice(["No", "No", "Yes"]) for name in CATEGORICAL
    }
    record |= {
        "general_health": rng.choice(["Good", "Fair", "Poor"]),
        "covid_pos": rng.choice(["No", "Yes", "Home test"]),
        "hiv_testing": "No",
        STATE: rng.choice(["Hot", "Hot", "North", "South", "West, Outer"]),
        "physical_health_days": rng.choice([0.0, -0.0, 1.0, 2.0, 5.0, 30.0]),
        "mental_health_days": rng.choice([0.0] * 9 + [3.0]),
        "sleep_hours": rng.randint(4, 10),
        "height_in_meters": round(rng.gauss(1.7, 0.1), 2),
        "bmi": round(rng.lognormvariate(3.3, 0.2), 2),
    }
    log_odds = -3 + 2 * (record["had_angina"] == "Yes") + (record["bmi"] - 27) / 8
    return record | {
        TARGET: "Yes" if rng.random() < 1 / (1 + math.exp(-log_odds)) else "No"
    }


def edge_case_responses(rng: random.Random, ids: Iterable[int]) -> list[Record]:
    """Build responses where a third repeat the defaults and many have missing or invalid values."""
    records = []
    for response_id in ids:
        record = make_realistic_response(rng, response_id)
        u = rng.random()
        if u < 0.33:
            zero = rng.choice([0.0, -0.0])
            record = make_response(
                response_id, state_name=record[STATE], physical_health_days=zero
            )
        elif u < 0.43:
            record |= dict.fromkeys(
                rng.sample([*ANSWERS, STATE, TARGET], rng.choice([1, 1, 5]))
            )
        elif u < 0.47:
            record[rng.choice([name for name in _NUMBERS if name != "sleep_hours"])] = (
                math.nan
            )
        elif u < 0.62:
            record[rng.choice([TARGET, STATE, "sex", "had_stroke"])] = rng.choice(
                EDGE_CASE_TEXTS
            )
        elif u < 0.66:
            record[rng.choice(NUMERIC)] = rng.choice([-1, 99])
        records.append(record)
    return records


def edge_case_feed() -> list[Record]:
    """Build messages with a hot key, null and tied timestamps, late arrivals and redeliveries."""
    rng = random.Random(2)
    start = datetime(2025, 2, 2, 12)
    ids = [
        rng.choice([7, rng.randint(1, 60), rng.randint(880, 1100)]) for _ in range(400)
    ]
    messages = []
    for message_id, record in enumerate(edge_case_responses(rng, ids)):
        event_time = start + timedelta(
            hours=12 * rng.randint(0, 30), microseconds=-rng.randint(0, 1)
        )
        delay = timedelta(
            hours=rng.choice([-1, 0, 24, 400]), microseconds=rng.randint(0, 1)
        )
        times = {
            "answered_at": event_time if rng.random() < 0.9 else None,
            "received_at": event_time + delay,
        }
        messages += [{"message_id": message_id} | times | record] * rng.choice(
            [1, 1, 1, 2, 5]
        )
    rng.shuffle(messages)
    return messages


def to_csv_line(record: Mapping[str, Any]) -> str:
    """Serialize a response as a CSV line."""
    values = [record[name] for name in SCHEMA.names]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        ["NaN" if v is math.nan else v for v in values]
    )
    return buffer.getvalue()


def csv_lines(files: Mapping[int, Sequence[str]]) -> list[Record]:
    """Build ``survey_csv_lines`` rows from each file's data lines, prepending a header per file."""
    records = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, texts in files.items()
        for line_no, text in enumerate([HEADER, *texts], start=1)
    ]
    return [
        {"line_id": line_id} | record
        for line_id, record in enumerate(reversed(records))
    ]


def edge_case_csv_lines() -> list[Record]:
    """Build CSVs with truncation, bad numbers, blanks, duplicates, no data and a quoted header."""
    valid = [
        to_csv_line(record)
        for record in edge_case_responses(random.Random(3), [*range(300)] * 2)
    ]
    quoted = to_csv_line(
        make_response(5, sex='a "b", c', had_stroke='"', tetanus_last10_tdap='x, "y"\\')
    )
    literals = [
        "+7",
        "-0",
        "007",
        "7.",
        ".5",
        "7e0",
        " 7",
        "7 ",
        "7d",
        "0x7",
        "Inf",
        "nan",
        "NaN",
    ]
    literals += ["1,5", "2147483648", "9223372036854775808", "-", ".", "e5", "٧"]
    numeric_cases = [
        to_csv_line(make_response(9) | {column: text})
        for column in (KEY, "sleep_hours", "bmi")
        for text in literals
    ]
    others = [
        "",
        "   ",
        ",",
        '""',
        '"',
        "#1,No",
        HEADER,
        valid[0] + ",,x",
        quoted + ',"open',
    ]
    others.append(
        to_csv_line(make_response(11)).replace("No", '""', 1).replace("11", '"11"')
    )
    truncated = [quoted[:length] for length in range(1, len(quoted) + 1)]
    files = {
        -4: valid + valid[:9],
        2: truncated,
        3: [],
        8: numeric_cases + others,
        2**40: ["", " "],
    }
    lines = csv_lines(files)
    lines[-1]["line_text"] = ",".join(f'"{name}"' for name in SCHEMA.names)
    return lines


def edge_case_score_log() -> list[Record]:
    """Build tied, narrow-range, single-class and invalid scores, with duplicates and a hot key."""
    rng = random.Random(4)
    score_transforms = {
        "fine": lambda score: score,
        "coarse": lambda score: round(score, 2),
        "～crowded": lambda score: 0.5 + score * 1e-5,
        "😀constant": lambda score: 0.5,
    }
    invalid_probabilities = [None, [], [1.0], [0, math.nan], [0, None], [0, 2]]
    rows = []
    for i in range(500):
        label = float(rng.random() < 0.3)
        respondent = {"case_id": rng.choice([0, i, i]), "label": label}
        for name in (STATE, "sex", "age_category"):
            respondent[name] = rng.choice(["a", "b", "", None])
        for model, transform in score_transforms.items():
            score = transform(min(max(rng.gauss(0.35 + 0.3 * label, 0.25), 0.0), 1.0))
            row = respondent | {"model_name": model, "prediction": float(score > 0.5)}
            row["probability"] = [1 - score, score]
            if rng.random() < 0.08:
                row["probability"] = rng.choice(invalid_probabilities)
            elif rng.random() < 0.08:
                row[rng.choice(["label", "prediction"])] = rng.choice(
                    [None, 2.0, math.nan]
                )
            for _ in range(4 if label else 1):
                rows.append(
                    row | {"data_split": rng.choice(["train", "test", "test", "Test"])}
                )
    negative_case = {
        "case_id": 1,
        "label": 0.0,
        "prediction": 0.0,
        "probability": [0.9, 0.1],
    }
    return rows + [
        negative_case | {"model_name": "one class", "data_split": "test"},
        negative_case | {"model_name": "untested", "data_split": "train"},
    ]


def recode_rules() -> list[Record]:
    """Return :data:`RULES` as table rows."""
    names = list(_COLUMNS["recode_rules"])
    return [
        dict(zip(names, (rule_id, *rule), strict=True))
        for rule_id, rule in enumerate(RULES)
    ]


def codebook() -> list[Record]:
    """Build a codebook with bounded, half-bounded and unbounded ranges."""
    allowed = [
        "No",
        "Yes",
        "Good",
        "Fair",
        "Poor",
        "Home test",
        "Hot",
        "North",
        "South",
        "it's",
    ]
    ranges = [(0, 30), (0, None), (1, 24), (None, 2.3), (12, 80), (None, None)]
    return [
        {"column_name": name, "answers": allowed}
        for name in ANSWERS
        if name not in _NUMBERS
    ] + [
        {"column_name": name, "answers": [], "min_value": low, "max_value": high}
        for name, (low, high) in zip(_NUMBERS, ranges, strict=True)
    ]


def saved_model_terms() -> list[Record]:
    """Build shuffled terms for two models.

    Includes tied coefficients, an empty vocabulary and a zero-width scaling range.
    """
    rng, terms = random.Random(5), []
    for model in ("champion", "a rival/2"):
        names = ["intercept", *LAYOUT.features]
        for name in rng.sample(names, len(names)):
            term = {"model_name": model, "term": name, "answers": []}
            term |= {"scale_min": 0, "scale_max": 1}
            term["coefficient"] = (
                -0.61 if name == "intercept" else rng.choice([-0.25, 0.0, 0.25])
            )
            if name in NUMERIC:
                term |= {
                    "scale_min": 2,
                    "scale_max": 2 if name == "sleep_hours" else 31,
                }
            elif name in CATEGORICAL and name != "had_copd":
                term["answers"] = ["No", "Yes", "Good", "${x}"]
            terms.append({"term_id": len(terms)} | term)
    return terms[::-1]
