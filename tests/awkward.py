"""Generate a synthetic recording with a high rate of edge-case rows, ties, boundary values and hot keys.

The malformed lines and messages are intentional.
"""

import random
from datetime import datetime, timedelta

from moodstream.sources.recording import SCHEMAS
from tests.building import (
    LEXICON_ROWS,
    address,
    commit_line,
    like_line,
    make_message,
    write_table,
)

NAN, INFINITY = float("nan"), float("inf")

WORDS = (
    "great good solid odd slow bad terrible very slightly pretty halfway not never isn’t no GOOD "
    "NBA nba #WNBA fanbase Monarch MONARCH's Monarchs defense game game naïve 日本 42 ! ? "
    "#red #Red #green #blue_2 #été ## https://example.com/nba httpd \U0001f3c0"
).split() + ["\r\n", "\t", " ", "#north #south", "#south #east", "Monarch defense"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "https://example.com/nba",
    "123",
    "[NBA]",
    '{"nba":1}',
    "nba " + "very good game " * 800,
]
REPEATED_TEXT = "NBA Monarch defense is not very good #red"

MALFORMED_JSON = [
    None,
    "",
    "null",
    "[1]",
    '"nba"',
    '{"text":',
    "{'text':'nba'}",
    '{"text":"nba"} x',
    '{"text":"nba"}{}',
]
EDGE_CASE_TIMES = [
    None,
    "",
    "junk",
    "2025-02-30",
    "2025",
    "2025-04-30",
    1746000000,
    "2037-01-01T00:00:00Z",
    "1970-01-01",
]
MALFORMED_REPLIES = ["not an object", {"parent": {"uri": "at:///"}}]
LAGS = [0, 0, 1, 5, 10, 10, 11, 60, 70, 3600, 3601, 90_000, -1, -600]

# Cluster arrivals around report boundaries: two midnights and the dashboards' as-of time.
BURST_START_TIMES = [
    datetime(2025, 4, 29),
    datetime(2025, 4, 30),
    datetime(2025, 5, 1),
    datetime(2025, 5, 1, 3),
]


def write_edge_case_recording(folder, n_rows=600, seed=7):
    dice = random.Random(seed)
    tables = {
        "feed_events": _random_feed_events(dice, n_rows),
        "raw_messages": _random_messages(dice, n_rows, _random_raw_post),
        "scored_messages": _random_messages(dice, n_rows, _random_scored_post),
        "post_points": [
            _random_point(dice, row_id, time)
            for row_id, time in enumerate(_random_arrival_times(dice, n_rows))
        ],
        "rated_posts": [
            (
                row_id,
                time,
                _random_text(dice),
                _random_polarity_tag(dice),
                _random_subjectivity_tag(dice),
            )
            for row_id, time in enumerate(_random_arrival_times(dice, n_rows))
        ],
        "lexicon": LEXICON_ROWS,
        "watch_terms": _with_row_numbers(
            ("NBA", "en"),
            ("nba", "en"),
            ("monarch d", None),
            ("?", "fr"),
            ("\U0001f3c0", None),
            ("", None),
            (None, "en"),
        ),
        "saved_searches": _with_row_numbers(
            ("Monarch defense", None),
            ("monarch, DEFENSE", "Negative"),
            ("game game", None),
            ("good game very", None),
            ("日本", "negative"),
            ("unheard", None),
            ("?!", None),
            (None, None),
        ),
    }
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", SCHEMAS[name], rows)
    return folder


def _with_row_numbers(*rows):
    return [(row_number, *row) for row_number, row in enumerate(rows)]


def _random_arrival_times(dice, n_rows):
    """Return sorted timestamps at coarse intervals, so ties and gaps exactly equal to a threshold are common."""
    offsets = (dice.randint(-6, 6) * dice.choice([10, 60, 300]) for _ in range(n_rows))
    return sorted(
        dice.choice(BURST_START_TIMES) + timedelta(seconds=offset) for offset in offsets
    )


def _maybe_edge_case(dice, default, edge_cases):
    return dice.choice(edge_cases) if dice.random() < 0.15 else default


def _random_text(dice):
    text = " ".join(dice.choices(WORDS, k=dice.randint(1, 12)))
    return _maybe_edge_case(
        dice, dice.choice([text, text, REPEATED_TEXT]), EDGE_CASE_TEXTS
    )


def _random_event_time(dice, arrival_time):
    time = arrival_time - timedelta(seconds=dice.choice(LAGS))
    iso_variants = [
        f"{time:%FT%T}Z",
        f"{time:%FT%T}",
        f"{time:%FT%T}.000999Z",
        f"{time + timedelta(hours=2):%FT%T}+02:00",
    ]
    return _maybe_edge_case(dice, dice.choice(iso_variants), EDGE_CASE_TIMES)


def _random_polarity_tag(dice):
    return _maybe_edge_case(
        dice,
        dice.choice(["Positive", "Neutral", "Negative", "Negative"]),
        [None, "negative", "Positive "],
    )


def _random_subjectivity_tag(dice):
    return _maybe_edge_case(
        dice, dice.choice(["Subjective", "Objective"]), [None, "", "objective"]
    )


def _drop_random_keys(dice, fields):
    return {key: value for key, value in fields.items() if dice.random() > 0.05}


def _random_feed_events(dice, n_rows):
    events, post_uris = [], [address("viral", "k0")]
    for seq, time in enumerate(_random_arrival_times(dice, n_rows)):
        did = _maybe_edge_case(dice, dice.choice(["viral", *"aabcd"]), [None, ""])
        rkey = f"k{dice.randrange(40)}"
        target_uri = dice.choice(
            [
                post_uris[0],
                post_uris[-1],
                dice.choice(post_uris),
                address("a", f"k{seq % 40}"),
            ]
        )
        record = {
            "text": _maybe_edge_case(
                dice,
                _random_text(dice),
                [REPEATED_TEXT, REPEATED_TEXT, 7, ["nba"], {"a": "nba"}],
            ),
            "langs": _maybe_edge_case(
                dice,
                ["en"],
                [None, [], "en", ["EN"], ["fr", "en", "en"], [1, None, "1"], [["en"]]],
            ),
            "createdAt": _random_event_time(dice, time),
            "reply": _maybe_edge_case(
                dice,
                dice.choice([None, {"parent": {"uri": target_uri}}]),
                MALFORMED_REPLIES,
            ),
        }
        operation = _maybe_edge_case(dice, "create", ["update", "delete", None])
        post = commit_line(
            _drop_random_keys(dice, record),
            operation,
            rkey=_maybe_edge_case(dice, rkey, [rkey, None, 5, "5"]),
        )
        edge_cases = [
            *MALFORMED_JSON,
            post[:-1],
            post + "}",
            '{"kind":"identity"}',
            '{"kind":"commit","commit":[]}',
        ]
        events.append(
            (
                seq,
                time,
                did,
                _maybe_edge_case(
                    dice, dice.choice([post, post, like_line(target_uri)]), edge_cases
                ),
            )
        )
        post_uris.append(address(did, rkey))
    return (
        events
        + dice.choices(events, k=n_rows // 10)
        + dice.choices(events[:5], k=n_rows // 3)
    )


def _random_raw_post(dice, time):
    return {
        "text": _maybe_edge_case(
            dice, _random_text(dice), [REPEATED_TEXT, 7, True, ["a"]]
        ),
        "created_at": _random_event_time(dice, time),
    }


def _random_scored_post(dice, time):
    edge_case_scores = ["0.5", "-1e-1", 7, 0, 0, None, "", "0,5", "NaN", [1], True]
    return {
        "text": _maybe_edge_case(dice, _random_text(dice), [12]),
        "ts": _random_event_time(dice, time),
        "polarity_v": _maybe_edge_case(dice, dice.randint(-8, 8) / 8, edge_case_scores),
        "polarity": _random_polarity_tag(dice),
        "subjectivity_v": _maybe_edge_case(
            dice, dice.randint(0, 10) / 10, edge_case_scores
        ),
        "subjectivity": _random_subjectivity_tag(dice),
        "Text": "ignored",
    }


def _random_messages(dice, n_rows, make_post):
    messages = []
    malformed_values = [
        b'{"text":"\xff"}',
        *(None if text is None else text.encode() for text in MALFORMED_JSON),
    ]
    duplicate_post = make_post(dice, BURST_START_TIMES[1])
    for offset, time in enumerate(_random_arrival_times(dice, n_rows)):
        value = (
            duplicate_post
            if offset % 3 == 0
            else _maybe_edge_case(
                dice, _drop_random_keys(dice, make_post(dice, time)), malformed_values
            )
        )
        messages.append(make_message(offset, value, time, dice.choice([0, 0, 1, 2])))
    return messages


def _random_point(dice, row_id, loaded_at):
    edge_case_scores = [None, NAN, INFINITY, -INFINITY, 1.5, -0.0]
    event_time = loaded_at - timedelta(seconds=dice.choice(LAGS))
    edge_case_times = [event_time] * 6 + [
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(2037, 1, 1),
    ]
    return (
        row_id,
        _maybe_edge_case(dice, "social_post", ["Social_Post", "", "a/b=c %[*]"]),
        _random_polarity_tag(dice),
        _random_subjectivity_tag(dice),
        _maybe_edge_case(dice, dice.randint(-8, 8) / 8, edge_case_scores),
        _maybe_edge_case(dice, dice.randint(0, 8) / 8, edge_case_scores),
        _random_text(dice),
        _maybe_edge_case(dice, event_time, edge_case_times),
        loaded_at,
    )
