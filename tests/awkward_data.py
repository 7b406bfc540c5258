"""Edge-case test data. All of it is synthetic, including the deliberately malformed files and scores."""

import random
from datetime import UTC, datetime, timedelta
from math import inf, nan

from corpuslab.queries.streams import SERVING_CHECKPOINT
from tests.helpers import raw_post

TEXTS = [
    None,
    "",
    "   ",
    "NA",
    "null",
    " outer space ",
    "\ufeffstarts with a mark",
    "#not a comment",
    'say "hi", then ""twice""',
    '"',
    "ends with a backslash\\",
    'backslash\\" and quote',
    "line\nfeed",
    "carriage\rreturn\r",
    "both\r\nkinds\n",
    "nul\x00byte",
    "odd\x1cwhite\x85space\u00a0here\u2028too",
    "<b>pain</b> **bad**",
    "a <\nb> c",
    "<> <<",
    "<a<>",
    "*a\nb* `c\rd`",
    "took `x` for $5 or $6",
    "C:\\tmp",
    "\\begin{\\begin{eq} x",
    "\\end{\n}",
    "Голова болит 😀😀",
    "très müde_2 pain e\u0301",
    "👩\u200d⚕️ 👍🏽 ©",
    "flag 🇫🇷",
    "half a flag 🇩",
    "keycap 1\ufe0f\u20e3",
    "bare 1 # and \u20e3",
    "𝒜𝒷 𠀀 ½ ٣",
    "x" * 100,
    "x" * 101,
    "pain " * 300 + "late",
    "painpain " * 130,
    "[CLS] pain ##pain",
]
# Sparse, negative and extreme IDs, plus boundary values around powers of two.
ROW_IDS = [
    -(2**63),
    -(2**40) - 1,
    -5,
    *range(150),
    2**16 - 1,
    2**16,
    2**40,
    2**43 - 1,
    2**43,
    2**63 - 2,
    2**63 - 1,
]

HEADER = "id,file_name,origin,type,split,language,text,label"
FILES = {
    "plain/train_data.csv": f"{HEADER}\n1,f,o,t,s,en,hello,1\n2,f,o,t,s,ru,,0\n1,f,o,t,s,en,hello,1\n",
    "windows/dev_data.csv": f'\ufeff{HEADER}\r\n1,f,o,t,s,fr,"two\r\nlines, ""quoted""",1.0\r\n\r\n2,f,o,t,s,de,end,0',
    "turned/dev.csv": '"label","extra",text,language,split,type,origin,file_name,id\nyes,x,"NA",en,s,t,o,f,N/A\n01\n',
    "dev/train_labels.csv": f'\n\n{HEADER}\n,,,,,en, a\\ ,-1\n,,,,,en,"\\",1234567890\n,,,,,EN,5" tall,"1"\n""\n \n',
    "empty/train_data.csv": "",
    "blank/train_data.csv": "\ufeff\r\n\n",
    "header only/train_data.csv": HEADER,
    "misnamed/train_data.csv": 'ID,file_name,origin,type,split,language, text,label\n1,2,3,4,5,6,7,8,9,"open',
    "open+quote/train_data.csv": f'{HEADER}\n1,2,3,4,5,6,7,8,9\n1,f,o,t,s,en,"never ""closed""\n\n',
    "wide/dev_data.csv": f"{HEADER}\n1,f,o,t,s,en,fine,1\n2,f,o,t,s,en,wide,1,\n",
}

LOGITS = [
    *([0.0, step / 4] for step in range(-6, 7)),
    [0.0, -0.0],
    [-900.0, 900.0],
    [1e-300, 2e-300],
    [nan, 1.0],
    [1.0, inf],
    [None, 1.0],
    [1.0],
    [1.0, 2.0, 3.0],
    [],
    None,
]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the edge-case rows, keyed by table name."""
    rng = random.Random(7)
    steps = [
        (name, step)
        for name in ("a_results", "org-b_results")
        for step in (1000, 2000, 3000)
    ]
    return {
        "train_posts": _posts(rng),
        "dev_posts": _posts(rng),
        "generated_posts": [
            (row_id, text, rng.choice([1, 1, 0, 2, None]))
            for row_id, text in enumerate(TEXTS)
        ],
        "corpus_files": list(FILES.items()),
        "dev_scores": _generate_score_rows(rng),
        "step_scores": [
            (*rng.choice(steps), rng.choice([0, 1, -100, None]), rng.choice(LOGITS))
            for _ in range(200)
        ]
        + [("c_results", step, 0, [1.0, 0.0]) for step in (100, 20000)],
        "eval_report": _generate_report_rows(rng),
        "sweep_models": [
            (name,)
            for name in (
                "a",
                "a",
                "org/b",
                "org-b",
                "c",
                "d",
                "unsaved",
                "torvane-base",
                "",
            )
        ],
        "result_paths": [
            (SERVING_CHECKPOINT,),
            (SERVING_CHECKPOINT.replace("checkpoint-2000", "tokenizer"),),
        ]
        + [
            (f"./results/{entry}",)
            for entry in (
                *(
                    f"a_results/{name}"
                    for name in ("checkpoint-1000", "checkpoint-2000", "tokenizer")
                ),
                *(
                    f"org-b_results/{name}"
                    for name in ("checkpoint-2000", "checkpoint-3000", "old/tokenizer")
                ),
                *(
                    f"c_results/{name}"
                    for name in ("checkpoint-100", "checkpoint-20000", "tokenizer")
                ),
                *(
                    f"d_results/{name}"
                    for name in ("checkpoint-2000\n", "checkpoint-1234567890")
                ),
                "d_results/tmp-checkpoint-2000",
                "bare/checkpoint-2000",
                "bare/tokenizer",
                "notes.txt",
            )
        ],
        "vocab_pieces": list(
            enumerate("[PAD] [UNK] [CLS] [SEP] pa pain ##pain ##p x ##x # 𝒜".split())
        ),
        "checkpoint_weights": [
            (SERVING_CHECKPOINT, "[CLS]", 0.5, -0.5),
            (SERVING_CHECKPOINT, "pain", -0.25, 0.75),
            (SERVING_CHECKPOINT, "late", 1000.0, 0.0),
            (SERVING_CHECKPOINT, "*", nan, 0.5),
            ("./results/a_results/checkpoint-2000", "😀", -inf, 1.0),
            ("./results/org-b_results/checkpoint-2000", "[CLS]", nan, inf),
        ],
    }


def _posts(rng: random.Random) -> list[tuple]:
    """Generate posts where English covers every text, German has one class and text length, and French is absent."""
    row_ids = rng.sample(ROW_IDS, len(ROW_IDS))
    rows = [("en", text, index % 2) for index, text in enumerate(TEXTS)] + [
        ("de", "gut", 0)
    ] * 3
    while len(rows) < len(row_ids):
        language = rng.choice(["en", "en", "ru", "ru", "ru", "EN", "en ", "", None])
        rows.append(
            (language, rng.choice(TEXTS), rng.choice([0, 0, 0, 1, 1, 1, -1, 2, None]))
        )
    return [raw_post(row_id, *row) for row_id, row in zip(row_ids, rows)]


def _generate_score_rows(rng: random.Random) -> list[tuple]:
    start = datetime(2025, 3, 1, tzinfo=UTC)
    rows = []
    for score_id in range(900):
        row_id = 7 if rng.random() < 1 / 3 else rng.choice([*ROW_IDS, 999, 1000])
        scored_at = start + timedelta(
            minutes=30 * rng.randrange(6), microseconds=-rng.randrange(2)
        )
        rows.append(
            (
                score_id,
                rng.choice(["a", "B", "\uffe5", "😀"]),
                row_id,
                rng.choice(LOGITS),
                scored_at,
            )
        )
    rows += [
        (1000 + row_id, "always negative", row_id, [1.0, 0.0], start)
        for row_id in range(40)
    ]
    rows += [
        (2000, "only broken", 1, None, start),
        (2001, "only unknown", 5000, [0.0, 1.0], start),
    ]
    rows += rng.choices(rows, k=100)
    return rng.sample(rows, len(rows))


def _generate_report_rows(rng: random.Random) -> list[tuple]:
    values = [0.0, 0.1, 0.5, 0.5, 0.9, 1.0, nan, None]
    names = ["a_results", "a_results", "Z_results", "é_results", None]
    flags = [0, 1, 2, None]
    rows = [
        (3 * line, rng.choice(names), *rng.choices(values, k=8), rng.choice(flags))
        for line in range(60)
    ]
    return [
        *rows,
        (500, "once", *[0.3] * 8, 1),
        *((600 + line, "steady", *[0.1] * 8, 0) for line in range(7)),
    ]
