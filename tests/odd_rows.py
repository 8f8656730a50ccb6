"""Small test tables in which nearly every row is an edge case.

All data is synthetic, including the corrupted text and the log lines.
"""

import csv
import io
from itertools import accumulate
from random import Random

from reelgauge.sources.tables import MOVIE_COLUMNS
from tests.support import INF, NAN, at

_INVALID_NUMBERS = [
    None,
    "",
    " ",
    "n/a",
    "NaN",
    "Infinity",
    "7,5",
    "1d",
    "\t7",
    "7\n",
    "1e999",
    "٧",
]
_YEARS = [
    "1919.9",
    "1920",
    "1994.0",
    " 1999.7 ",
    "2.003e3",
    "2025.9",
    "2026",
    "-5",
    "1e12",
]
_SCORES = [
    "0",
    "0.0",
    "-1",
    "7.1",
    "7.2",
    "7.3",
    "9.7",
    "6.25",
    "2.675",
    ".5",
    "8.",
    "+95e-1",
]
_COUNTS = [
    "0",
    "-1",
    "9999.9",
    "10000",
    " 50000",
    "+1e5",
    "100000.0",
    "9007199254740993",
    "1e19",
]
_LISTS = [
    None,
    "",
    " ",
    "/",
    "a",
    "A",
    "a/b",
    " a / ",
    "a//b",
    "a/a",
    "b c/\ta",
    "é/é/😀/ｚ",
]
_TEXTS = [
    None,
    "",
    " ",
    "\t",
    "null",
    "#one, two",
    'say "two"\r\ntwo\\',
    "one two　one\x1ctwo​one\x85",
    "﻿One one. 😀 ｚ\n\n",
]
_SCRAPE_INTERVALS = [30, 30, 30, 30, 29.5, 0.001, 45, 45.001, 60, 300, 300.5, 7300]


def _with_duplicates(rng: Random, rows: list) -> list:
    duplicated_rows = (
        rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    )
    return rng.sample(duplicated_rows, len(duplicated_rows))


def _make_movie(rng: Random) -> tuple:
    def pick_number(candidates: list) -> str | None:
        return rng.choice(candidates if rng.random() < 0.85 else _INVALID_NUMBERS)

    movie_id = rng.choice([None, " ", " 1 ", *map(str, range(30))])
    title, original_title, summary = rng.choices(_TEXTS, k=3)
    numeric_fields = pick_number(_YEARS), pick_number(_SCORES), pick_number(_COUNTS)
    list_fields = rng.choices(_LISTS, k=3)
    return (
        movie_id,
        title,
        original_title,
        *numeric_fields,
        *list_fields,
        pick_number(_COUNTS),
        summary,
    )


def _make_csv_body(rng: Random) -> str:
    body = io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    writer = csv.writer(
        body, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerows([()] * rng.randrange(2) + [MOVIE_COLUMNS])
    for _ in range(rng.choice([0, 1, 30])):
        writer.writerow(
            (*_make_movie(rng), "extra")[: rng.choice([0, 1, 5, 11, 11, 11, 12])]
        )
    return rng.choice([body.getvalue()] * 4 + [body.getvalue().rstrip("\r\n"), ""])


def _make_uploads(rng: Random) -> list:
    key_stems = [
        "a",
        "A",
        "_b",
        "deep/er/still/.c",
        "d e/é%20*",
        "../out",
        "x//y",
        "/root",
        "./z",
    ]
    rows = []
    for upload_id in rng.sample(range(60), 60):
        suffix = rng.choice([".csv", ".csv", ".txt", ".CSV.gz"])
        body = (
            _make_csv_body(rng)
            if suffix != ".txt"
            else "".join(rng.choices(_TEXTS[1:], k=2))
        )
        content_type = [None, "", "text/csv; charset=é"][upload_id % 3]
        rows.append(
            (
                upload_id,
                rng.choice(key_stems) + suffix,
                at(rng.randrange(4)),
                content_type,
                body,
            )
        )
    return rows


def _make_scrape_times(rng: Random) -> list[float]:
    intervals = rng.choices(_SCRAPE_INTERVALS, k=rng.choice([0, 1, 40, 40]))
    return list(accumulate(intervals, initial=rng.choice([3300, 6900, 7199.999999])))


def _make_cpu_samples(rng: Random) -> list:
    rows = []
    for node in range(8):
        times = (
            [-200_000, *_make_scrape_times(rng)]
            if node == 0
            else _make_scrape_times(rng)
        )
        for cpu, mode in [("0", "idle"), ("1", "idle"), ("0", "user"), ("0", "Idle")]:
            counter = rng.choice([0.0, -40.0, 5e6])
            for time in times:
                counter = rng.choice(
                    [counter + rng.uniform(0, 20)] * 8 + [counter, 0.25]
                )
                sample_value = rng.choice([counter] * 12 + [NAN, NAN, INF])
                rows.append((f"node-{node}", cpu, mode, at(time), sample_value))
    return _with_duplicates(rng, rows)


def _make_memory_samples(rng: Random) -> list:
    samples = {}
    for _ in range(120):
        labels = (
            rng.choice(["default"] * 4 + ["monitoring", "default-staging", "", None]),
            rng.choice([None, "", *[f"pod-{index}" for index in range(14)]]),
            rng.choice([None, "", "backend", "redis", "other"]),
            f"node-{rng.randrange(9)}",
            rng.choice("xy"),
        )
        for time in [
            *_make_scrape_times(rng),
            *rng.sample([89_700, 89_700.5, 89_970, 90_000], 2),
        ]:
            samples[(*labels, at(time))] = rng.choice(
                [2.0**20, 2.0**20, 3e9, 1234.5, 0.0, NAN, INF]
            )
    return _with_duplicates(rng, [(*key, value) for key, value in samples.items()])


def _make_requests(rng: Random) -> list:
    rows = []
    for request_id in range(900):
        end_time = rng.choice([3300, 6900, 7200, 89_700]) + rng.choice(
            [-1.5, 0, 5, 5.000001, 30, 300, rng.uniform(0, 900)]
        )
        row = {
            "request_id": request_id,
            "ts": at(end_time),
            "logged_at": at(end_time + rng.choice([-2, 0.25, 5, 5.001, 3600, 3601])),
            "run_id": rng.choice([None, 99, *range(7)]),
            "worker": rng.choice([None, 0, 1]),
            "client_addr": rng.choice(
                [None, "", "gateway", "Gateway", str(rng.randrange(500))]
            ),
            "url_path": rng.choice(
                [None, "/api/ping", "/api/visits/", *["/api/visits"] * 3]
            ),
            "status": rng.choice([None, 199, 200, 200, 200, 299, 300, 500]),
            "latency_ms": rng.choice([None, -1, rng.randrange(5000)]),
            "served_by": rng.choice(
                [None, "", "unknown", "gone", "pod-0", "pod-1", "pod-2"]
            ),
        }
        rows.append(row)
    return _with_duplicates(rng, rows)


def _make_log_lines(rng: Random) -> list:
    rows = []
    for line_id in range(600):
        engine = rng.choice(
            ["engine=spark "] * 3 + ["engine=cached ", "engine=Spark ", ""]
        )
        executors = rng.choice(["0", "1", "2", "002", "?", "1234567890"])
        seconds = rng.choice(
            ["0", "0.0005", "2.6745", "3.", "", "nan", f"{rng.uniform(0, 9):.2f}"]
        )
        message = f"PERF_RESULT {engine}executor_instances={executors} elapsed_seconds={seconds}"
        line = rng.choice(["{}"] * 5 + ["  {} ", "WARN saw {}", "{}\n", "\t{}"]).format(
            message
        )
        rows.append(
            (line_id, 1, rng.choice("aaaaabcdefgh"), at(7200 + rng.randrange(5)), line)
        )
    return _with_duplicates(rng, rows)


def _make_images(rng: Random) -> list:
    rows = []
    for image_id in range(-3, 70):
        base_pixels = [0] * 100 + [7] + rng.choices([0, 0, 128, 255], k=682)
        invalid_pixels = [
            None,
            [],
            base_pixels,
            [*base_pixels, None],
            [*base_pixels, 256],
            [*base_pixels, -1],
        ]
        pixels = rng.choice([[*base_pixels, 0]] * 12 + invalid_pixels)
        label = rng.choice([None, -1, 10, *range(10)])
        split = rng.choice(["train", "train", "test", "test", "Test"])
        rows.append((image_id, split, label, pixels))
    return rows


def _make_train_runs(rng: Random) -> list:
    rows = []
    for run_id in range(40):
        start_time = 7195 + rng.randrange(3)
        finished_at = rng.choice(
            [None, *[at(start_time + duration) for duration in (-1, 0, 2.5, 10, 4000)]]
        )
        workers = rng.choice([0, 1, 2, 2, 3])
        batch_size = rng.choice([0, 4, 4])
        settings = workers, 2, batch_size, 1.0, rng.choice([0, 25, 32])
        rows.append((run_id, rng.choice("ab"), *settings, at(start_time), finished_at))
    return rows


def _make_train_steps(rng: Random) -> list:
    losses = [0.00005, 2.67455, -0.12345] * 4 + [NAN, INF]
    rows = [
        (
            run_id,
            worker,
            epoch,
            step,
            at(7199 + rng.choice([0, 0.25, 2])),
            rng.choice(losses),
        )
        for run_id in range(15, 42)
        for worker in range(2 + run_id % 2)
        for epoch in (1, 2)
        for step in (0, 1, 100, 250)
        if rng.random() < 0.93
    ]
    return _with_duplicates(rng, rows)


def _make_class_scores(rng: Random) -> list:
    rows = []
    for run_id in (0, 1, 2, 99):
        for image_id in range(75):
            base_scores = rng.choices(
                [-3000.0, -1.5, 0.0, -0.0, 2.25, 2.25, 4000.0], k=9
            )
            trailing_scores = rng.choice(
                [[0.5]] * 8 + [[], [NAN], [None], [-INF], [1.0, 1.0]]
            )
            rows.append((run_id, image_id, base_scores + trailing_scores))
    return _with_duplicates(rng, rows)


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for all tables. Logs are skewed: about a third are duplicates of one row."""
    rng = Random(seed)
    durations = [30, 62, 1, 0, -20, 900, 4000, 10]
    single_line_texts = [text.replace("\r\n", " ").rstrip("\n") for text in _TEXTS[1:]]
    return {
        "movies_raw": _with_duplicates(rng, [_make_movie(rng) for _ in range(700)]),
        "object_uploads": _make_uploads(rng),
        "corpus_lines": [
            ("f", n, line) for n, line in enumerate(single_line_texts[::-1] * 3, 1)
        ],
        "node_cpu_samples": _make_cpu_samples(rng),
        "pod_memory_samples": _make_memory_samples(rng),
        "load_runs": [
            (run_id, "url", at(rng.choice([3300, 6930, 7200.5])), 2, duration)
            for run_id, duration in enumerate(durations)
        ],
        "api_requests": _make_requests(rng),
        "perf_log_lines": _make_log_lines(rng),
        "digit_images": _make_images(rng),
        "train_runs": _make_train_runs(rng),
        "train_steps": _make_train_steps(rng),
        "class_scores": _make_class_scores(rng),
    }
