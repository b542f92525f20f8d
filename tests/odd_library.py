"""Generate a small media library dataset covering edge cases. All data is synthetic, including
the corrupted documents."""

from __future__ import annotations

import json
import random

from brandreel.analyses import ANALYSES, TREND, Analysis
from brandreel.limits import MIB
from brandreel.shapes import ListType, RecordType, PayloadType
from tests.builders import timestamp_at, make_result_row, wav

BRANDS = [
    *(
        "Acme",
        "acme ",
        " ACME",
        "",
        "  ",
        "none",
        "IKKE",
        "Brand#2",
        "Brand#21",
        "C++ (Pro)",
    ),
    *(
        "Vélora",
        "Velora",
        "Veloras",
        "velorast",
        "Zembla",
        "Zembl",
        "Zemblo",
        "\tZembla",
        "+++",
    ),
]
PATHS = [
    *(
        f"{channel}clip {number}.mp4"
        for channel in ("", "ann/", "bo's/")
        for number in range(25)
    ),
    *(
        f"ann/chunks/clip 1_chunk_{number}.mp4"
        for number in ("000", "002", "0002", "017", "01")
    ),
    *(
        "chunks/clip 2_chunk_001.mp4",
        "ann/Clip 1.mp4",
        "x y/b #1%+é.MOV",
        "/rooted.m4a",
        ".hidden",
    ),
    *(
        "trailing.",
        "no suffix",
        "a.b/c",
        "two..dots.webm",
        "ann/xchunks/a_chunk_000.mp4",
    ),
]
SENTENCES = [
    *(
        "I love Acme.",
        "ACME is awful!",
        "Sponsored by Brand#21?",
        "brand#2, Brand#2 and acmes.",
    ),
    *(
        "C++ (Pro) is great but awful.",
        "VÉLORA\tvelora",
        "𝐀acme +++.",
        "Ikke 4.5 times.",
        "🎬",
    ),
]
SIZES = [0, 1, 100 * MIB, 100 * MIB + 1, 190 * MIB, 250 * MIB, 700 * MIB, 700 * MIB + 1]
TEXTS = {
    "brand_name": BRANDS,
    "role": ["primary", "competitor"] * 6 + ["incidental", "Primary"],
    "overall_sentiment": ["positive", "very_positive"] * 4 + ["negative", "Positive"],
    "primary_brand": BRANDS[:7],
    "mention_context": [*SENTENCES, "", " i love acme. "],
    "timestamp_approx": [
        "0:31",
        " 00:01:05 ",
        "45s",
        "1:75",
        "1000:00",
        "0:05\n",
        "100:59:59",
    ],
    "moderation_action": ["approve"] * 12
    + ["flag_for_review", "restrict", "remove", "Remove"],
    "approval_recommendation": ["approve"] * 12
    + ["approve_with_edits", "reject", "escalate", ""],
}
WORDS = [
    "slow mornings",
    "Slow Mornings ",
    "tech",
    "Tech",
    "food",
    "",
    " ",
    "ÉTÉ",
    "été",
]


def generate_edge_case_tables(seed: int = 3) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_stage() -> str:
        return choice(["video"] * 5 + ["audio"] * 3 + ["photo"])

    def random_hours() -> float:
        return choice([-1e6, -0.001, 0, 0, 23.9, 24, 100, 170, 170, 400, 1400])

    def generate_change_row(change_id: int) -> tuple:
        action = choice(["INSERT"] * 5 + ["DELETE"] * 3 + ["insert", "UPDATE"])
        return (
            change_id,
            random_stage(),
            choice(PATHS),
            choice(SIZES),
            timestamp_at(random_hours()),
            action,
            timestamp_at(random_hours()),
        )

    def generate_catalog_row(path: str) -> tuple:
        return (
            path,
            random_stage(),
            path.rpartition("/")[2],
            choice(SIZES),
            timestamp_at(random_hours()),
        )

    def generate_result_row(analysis: Analysis) -> tuple:
        return make_result_row(
            analysis,
            choice(PATHS),
            _generate_document(analysis, rng),
            random_hours(),
            random_stage(),
        )

    def shuffle_and_add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rng.sample(rows, len(rows)) + rng.choices(rows, k=len(rows) // 5)

    durations = [None, 0.0, -1.0, float("inf"), float("nan"), 7200.0, 7200.5] + [
        100.0
    ] * 9
    codecs = ["opus", "OPUS", " opus", "aac", "Vorbis", None]
    files = sorted({(choice(PATHS), random_stage()) for _ in range(130)})
    sentiment_terms = [
        ("love", "positive"),
        ("Great ", "positive"),
        ("awful", "negative"),
        ("acme", "other"),
    ]
    recordings = [
        *(
            wav(bytes(range(250)) * 40),
            wav(bytes(range(250)) * 20, bits=8, channels=2),
            wav(b""),
        ),
        *(wav(b"abc", bits=8), wav(b"abcd", tag=7), wav(b"abcd")[:-1], b"", b"junk"),
    ]
    return {
        "stage_files": [
            (*file, choice(SIZES), timestamp_at(random_hours())) for file in files
        ],
        "stage_changes": shuffle_and_add_duplicates(
            [generate_change_row(change_id) for change_id in range(-20, 700, 3)]
        ),
        "media_catalog": shuffle_and_add_duplicates(
            [generate_catalog_row(choice(PATHS)) for _ in range(170)]
        ),
        "probed_media": [
            (path, choice(SIZES), choice(codecs), choice(durations)) for path in PATHS
        ],
        "media_blobs": [
            (
                f"{folder}take #{number}%20é{suffix}",
                timestamp_at(number + 0.0001),
                content,
            )
            for number, content in enumerate(recordings)
            for folder in ("", "a=b/", "x [y]/_tmp/", "_k=v/")
            for suffix in (".wav", ".WAV")
        ],
        "lexicon_terms": [*((term, "brand") for term in BRANDS[:12]), ("+++", "brand")]
        + [
            *sentiment_terms,
            *sentiment_terms,
            ("sponsored by", "sponsor"),
            ("Zemblu", "brand"),
            ("Zembly", "brand"),
        ],
        **{
            analysis.table: shuffle_and_add_duplicates(
                [generate_result_row(analysis) for _ in range(170)]
            )
            for analysis in ANALYSES
        },
        "archive_trend_results": [generate_result_row(TREND) for _ in range(30)]
        + [
            (
                "old",
                "old",
                '{"emerging_trends": [null, 7, "x", [], {}], "a": 1, "a": 1}',
                timestamp_at(0),
            )
        ],
    }


def _generate_document(analysis: Analysis, rng: random.Random) -> str | None:
    payload = _fields(analysis.shape, rng)
    details = {"structured_output": [{"raw_message": payload}, {"raw_message": {}}]}
    payload_json = json.dumps(payload)
    if rng.random() < 0.12:
        return rng.choice(
            [
                None,
                "",
                "[]",
                "null",
                "No answer.",
                payload_json[:-1],
                f"{payload_json} Anything else?",
            ]
        )
    common_layouts = [
        payload,
        details,
        {"value": payload, "error": None},
        {"value": payload_json},
    ]
    rare_layouts = [
        *(
            {"value": details},
            {"value": json.dumps(details)},
            {"value": payload, "error": "late"},
        ),
        *(
            {"error": ""},
            {"value": None, "error": "busy"},
            {"value": payload_json[:-1]},
            {"value": "[]"},
        ),
        *({"structured_output": []}, {"error": None, **payload}, {"error": 7}, {}),
    ]
    return json.dumps(
        rng.choice(common_layouts * 8 + rare_layouts), indent=rng.choice([None, 1])
    )


def _fields(record_type: RecordType, rng: random.Random) -> dict:
    sampled_fields = (
        item for item in record_type.fields.items() if rng.random() > 0.05
    )
    return {
        name.title() if rng.random() < 0.02 else name: _value(name, field_type, rng)
        for name, field_type in sampled_fields
    }


def _value(name: str, field_type: PayloadType, rng: random.Random):
    if rng.random() < 0.07:
        return rng.choice([None, "none"])
    if isinstance(field_type, RecordType):
        return _fields(field_type, rng)
    if isinstance(field_type, ListType):
        return [_value(name, field_type.element, rng) for _ in range(rng.randrange(6))]
    if field_type.sql_type == "double":
        return rng.choice([0, 1, 0.3, 5.2, 7, 10, -2, "0.9", "high"])
    if field_type.sql_type == "boolean":
        return rng.choice([True, False, "true", "false", "unclear"])
    if name == "text":
        return rng.choice([" ", "\n\n", " \t"]).join(
            ["", *rng.choices(SENTENCES, k=5), ""]
        )
    return rng.choice(TEXTS.get(name) or [*field_type.allowed * 6, *WORDS, 7])
