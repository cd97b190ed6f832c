"""Edge-case input tables that still satisfy the key constraints.

All texts, addresses, links and chat replies are synthetic and deliberately malformed.
"""

import math
import random
from datetime import datetime, timedelta

from mailsift.sources.schemas import METRICS

MARKUP = (
    "<p> </p> <BR/> <a\nhref='x'> <!-- --> <!--> <script> </script> <SCRIPT\t> </ScRiPt\n> "
    "<scripts> <script_ <script <style> </style\r> <style/ < > <3 <! </ <é> <ſcript>"
).split(" ")
ENTITIES = (
    "&amp; &lt; &gt; &quot; &apos; &nbsp; &copy; &middot; &AMP; &euro; & amp; lt; # ; &#38; "
    "&#x26; &#X4a; &#0000000065; &#x000000041; &#0; &#xD800; &#57343; &#x10FFFF; &#1114112; "
    "&#99999999999; &#xFEFF; &#65534; &#128230; &#65 &#x; &#; &#x3C;b&#62;"
).split(" ")
MASKING_FRAGMENTS = (
    "http:// HTTPS://shop.example/a?b=1 www. WwW.x httpſ:// u@h.example ann.b+c@d-e.example.test "
    "a@b _x@y.z @ @@ @ann @𝐀 𝐀@b é@ü.ß . , - % 1 2.5 1,000.75 ٣ v1.20,5. <url> <email>"
).split(" ")
SPACES = [
    " ",
    " ",
    " ",
    "  ",
    "\t",
    "\n",
    "\r\n",
    "\r",
    "\x0b",
    "\x1f",
    "\x85",
    "\xa0",
    "\u2003",
]
SPECIAL_FRAGMENTS = [
    *"\"\\'\x00\u200b\u2028\u3000\ufeff\uffff",
    "e\u0301",
    "📦",
    "NULL",
    "nan",
    "007",
]
WORDS = (
    "verify account Lunch ok a I x_y don't Straße İki ΟΔΟΣ 𝐀𝐁 ｔａｒ グゾ 42 ²³".split()
)
LABELS = ["phishing", "legitimate"] * 4
LABELS += [" Phishing\t", "\xa0LEGITIMATE", "1", " 0"]
LABELS += ["01", "spam", "", None, "\u200b1", "PHİSHİNG"]
CSV_PIECES = [*'a10 ,,"', '""', '"x,y"', '"l\r\nb"', "\\", "\r", "\n", "\r\n"]
CSV_HEADERS = (
    'body,label "label",body id,body,label body,body,label body Body,label'.split()
)


def generate_tables(seed=0):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def make_text(fragments, max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    def make_sentence(max_words):
        return "".join(
            pick(WORDS) + pick(SPACES + SPECIAL_FRAGMENTS)
            for _ in range(rng.randint(0, max_words))
        )

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    all_fragments = (
        MARKUP
        + ENTITIES
        + MASKING_FRAGMENTS
        + SPACES * 3
        + SPECIAL_FRAGMENTS
        + [f"{w} " for w in WORDS]
    )
    common_bodies = [
        None,
        "",
        " ",
        "c",
        "bc",
        "<b>Win</b> now",
        "win  NOW",
        "📦" * 5000,
        "📦" * 5001,
    ]
    subjects = [None, None, "", "a", "ab", "A", " a", 'two\r\n"lines"\n']
    ids = [None, "", *(f"id-{n}" for n in range(60))]
    start = datetime(2024, 3, 30, 23, 59, 59)

    def make_message(row_no):
        use_common_body = rng.random() < 0.3
        body = (
            pick(common_bodies)
            if use_common_body
            else make_text(pick([all_fragments, MARKUP, MASKING_FRAGMENTS]), 14)
        )
        return {
            "row_no": row_no,
            "id": pick(ids),
            "subject": pick(subjects),
            "body": body,
        }

    def make_capture(row_no):
        return make_message(row_no) | {
            "source_type": pick(["email", "text", "Email", None]),
            "body_is_html": pick([True, False, None]),
            "label": pick([0, 0, 1, 1, -1, 2, None]),
            "captured_at": pick(
                [None, *(start + timedelta(hours=h) for h in (0, 1, 2, 24, -900))]
            ),
        }

    def make_export_file(file_no):
        lines = [
            pick(CSV_HEADERS),
            *(f"{make_text(CSV_PIECES, 2)},{pick(LABELS)}" for _ in range(3)),
        ]
        text = pick(["", "", "\ufeff", "\n"]) + pick(["\n", "\r\n"]).join(lines)
        text += make_text(CSV_PIECES, 2)
        return {
            "file_no": file_no,
            "file_name": pick(["a.csv"] * 12 + ["a.CSV", "a.csv.gz"]),
            "file_text": pick([text] * 12 + [None, "", "\ufeff", "\r\n\n", lines[0]]),
        }

    def make_corpus_row(msg_no):
        edge_cases = [
            None,
            "",
            "? !",
            "win now",
            "ok " * 2000,
            "k" * 100,
            "k" * 101,
            make_sentence(900),
        ]
        return {
            "msg_no": msg_no,
            "id": pick(
                ["", f"id-{rng.randrange(900)}", f"own-{msg_no}", f"own-{msg_no}"]
            ),
            "source_dataset": pick(
                ["mail"] * 5 + ["analyst"] * 5 + ["Mail", "all", ""]
            ),
            "source_type": pick(["email", "text", "text ", None]),
            "subject": pick([*subjects, make_text(SPACES + SPECIAL_FRAGMENTS, 3)]),
            "body_is_html": pick([True, False, False, None]),
            "body_clean": pick(edge_cases) if rng.random() < 0.2 else make_sentence(12),
            "label": pick([0] * 6 + [1] * 4 + [-1, 2, None]),
            "split": pick(
                ["train"] * 7 + ["val", "test"] * 3 + ["Test", "test ", "all", "", None]
            ),
        }

    def make_model_output(output_no):
        edge_cases = [math.nan, math.inf, -math.inf, 1e308, -1e308, 0.0, -0.0]
        margin = pick(
            [*edge_cases, 40.0, -800.0, *(round(rng.gauss(0, 3), 1) for _ in range(9))]
        )
        logits = pick(
            [[], [1.0], [0.0, 1.0, 2.0], [None, 1.0], [margin, margin], [0.5, margin]]
        )
        typical_values = [rng.randint(0, 100) / 100] * 20
        probability = pick(
            [*edge_cases, 1.0, 1.5, 0.29, 0.3, 0.57, 5e-324, *typical_values]
        )
        return {
            "output_no": output_no,
            "model": pick(["lr", "lr", "LR", ""]),
            "run_id": pick(["manual"] * 9 + ["manual ", f"rare-{rng.randrange(20)}"]),
            "split": pick(["val", "test", "test", "Test"]),
            "msg_no": rng.randrange(-5, 330),
            "label": pick([0] * 6 + [1] * 4 + [-1, None]),
            "probability": pick([probability, None]),
            "margin": pick([margin, None]),
            "logits": pick([logits, logits, None]),
        }

    def make_chat_call(call_no):
        replies = [None] * 6 + [
            "",
            "Phishing.",
            "not phishing",
            "\xa01\n",
            "1.",
            "legitimate",
            "0",
        ]
        return {
            "call_no": call_no,
            "msg_no": rng.randrange(-5, 250),
            "reply": pick(replies),
        }

    def make_leaderboard_entry(entry_no):
        metrics = {
            name: pick([None, math.nan, math.inf, 0.0, -0.0, 0.5, 0.75])
            for name in METRICS
        }
        names = ["epochs", "Epochs", "f1", "a.b`c", "", None]
        extras = [
            {"metric": pick(names), "amount": pick([1.0, None, math.nan])}
            for _ in range(2)
        ]
        return {
            "entry_no": entry_no,
            "model": pick(["lr", "LR", "nb", ""]),
            "run_id": pick(["manual", f"rare-{rng.randrange(30)}"]),
            "metrics": pick([metrics] * 5 + [None]),
            "extras": pick([extras, [], [None], None]),
        }

    def make_label_fix(fix_no):
        decided_at = pick([None, start, start, start + timedelta(days=1)])
        verdict = pick([*LABELS, "ambiguous"])
        return {
            "fix_no": fix_no,
            "id": pick(ids),
            "verdict": verdict,
            "decided_at": decided_at,
        }

    terms = "verify,account,verify account,Lunch,ok,ok ok,𝐀𝐁,ｔａｒ,url,win".split(",")
    pieces = "ve ver ##if ##ify ##y account ##k k o ##o 4 ##2 ' 𝐀 ##𝐁 # ## don t l ##un グ".split()
    return {
        "mail_feed": [
            make_message(n) | {"label": pick(LABELS)} for n in range(-3, 900)
        ],
        "analyst_feed": add_duplicates([make_capture(n) for n in range(900)]),
        "export_files": [make_export_file(n) for n in range(600)],
        "label_fixes": add_duplicates([make_label_fix(n) for n in range(120)]),
        "corpus": [make_corpus_row(n) for n in range(300)],
        "model_outputs": [make_model_output(n) for n in range(3000)],
        "chat_calls": add_duplicates([make_chat_call(n) for n in range(600)]),
        "leaderboard_log": add_duplicates(
            [make_leaderboard_entry(n) for n in range(200)]
        ),
        "saved_models": [
            {"model": model, "intercept": intercept}
            for model, intercept in {
                "lr": -0.25,
                "nb": 0.0,
                "without terms": 0.5,
            }.items()
        ],
        "saved_terms": [
            {
                "term": term,
                "model": model,
                "idf": pick([0.0, 1.5, 4.25]),
                "weight": rng.gauss(0, 1),
            }
            for model in ("lr", "nb", "unlisted")
            for term in terms
        ],
        "word_pieces": [
            {"piece": piece, "piece_id": 1000 + n} for n, piece in enumerate(pieces)
        ],
    }
