"""Edge-case rows for every table. All messages, names and addresses are synthetic."""

from datetime import datetime

FIRST_ID = 9_000_000_000

_MESSAGES = [
    (None, None),
    (None, ""),
    ("", " \t\r\n\u00a0\u2003"),
    ("Interview", "<html><style>p {color: red}</style>&nbsp;<br/></html>"),
    ("Status update", "Sadly, your papers reached us too late for this job."),
    ("Status update", "Your papers reached us."),
    ("NEXT STEPS", "PLEASE SIT THE SKILLS TEST BY 13/1/2025, 3-31-25 OR 1 APRIL 2025."),
    ("Offer", "The job is yours, 100% hired! But we went with someone else."),
    (
        "Assessment",
        "Due 2/30/2025, 3/1/202, \u0663/\u0663\u0661/2025 or Sept.\u00a05, 2025; sent 2024-01-01.",
    ),
    (
        "Screening",
        "Tell us your availability.\nregards,\r\n\r\nAda\nQuill\nauto@cars.example, Ada@Firm.example.",
    ),
    ("N/A", 'N/A, "quoted" \\ back\\"slash,\rlone\r\n  '),
    (
        "\U0001f600" * 80,
        'You applied for the "Caf\u00e9 Lead", position. Contact: Ada Quill, ada@firm.example',
    ),
    (
        "Again",
        'You applied for the "Caf\u00e9 Lead", position. We went with someone else. ada@firm.example..',
    ),
    (
        "Thread",
        "We read every submission with care. " * 1500
        + "Unfortunately we regret that the offer is closed.",
    ),
    ("Run", "x" * 5000 + "@" + "y" * 5000 + " a < b <> c"),
]

# The first timestamp falls in New York's DST gap; the second is in ISO week 1 of the following year.
_TIMES = [
    datetime(2025, 3, 9, 2, 30),
    *[datetime(2024, 12, 30, 0, 5)] * 2,
    None,
    datetime(2025, 1, 1, 12),
]
_COMPANIES = ["", "Firm", "Firm", None, "firm "]


def _make_message(message_idx: int) -> dict:
    subject, body = _MESSAGES[message_idx]
    return {
        "sender": [None, "", "desk@firm.example"][message_idx % 3],
        "parsed_datetime": _TIMES[message_idx % 5],
        "company": _COMPANIES[message_idx % 5],
        "subject": subject,
        "email_body": body,
    }


def _make_delivery(delivery_idx: int, email_idx: int, message_idx: int) -> dict:
    keys = {"delivery_id": FIRST_ID + delivery_idx, "email_id": FIRST_ID + email_idx}
    return (
        keys
        | {"received_at": datetime(2025, 3, 10, 2, 30, delivery_idx % 2)}
        | _make_message(message_idx)
    )


def _make_model_call(call_idx: int, email_idx: int, logits: list | None) -> dict:
    return {
        "call_id": FIRST_ID + call_idx,
        "email_id": FIRST_ID + email_idx,
        "scored_at": datetime(2025, 3, 9, 23, 59),
        "fast_logits": logits and logits[::-1],
        "balanced_logits": logits,
    }


_EMAILS = [{"email_id": FIRST_ID + i} | _make_message(i) for i in range(len(_MESSAGES))]

_CALLS = [
    _make_model_call(0, 0, [9.0, 0, 0, 0, 0, 0]),
    _make_model_call(1, 1, [1.0] * 6),
    _make_model_call(3, 2, [0, 2000.0, 0, 0, 0, -2000.0]),
    _make_model_call(3, 2, [0, 2000.0, 0, 0, 0, -2000.0]),
    _make_model_call(2, 2, [5.0, 0, 0, 0, 0, 0]),
    _make_model_call(4, 2, [float("nan"), 0, 0, 0, 0, 9.0]),
    _make_model_call(5, 3, [float("inf"), 0, 0, 0, 0, 0]),
    _make_model_call(6, 3, [float("-inf"), 0, 0, 0, 0, 0]),
    _make_model_call(7, 4, [None, 1.0, 0, 0, 0, 0]),
    _make_model_call(8, 4, []),
    _make_model_call(9, 4, [1.0] * 7),
    _make_model_call(10, 5, None),
    _make_model_call(11, 999, [0, 0, 3.0, 3.0, 0, 0]),
]

_CSV_TEXTS = [
    "",
    "\ufeff",
    "\n\r\n",
    "Unnamed: 0,email_body",
    '\ufeff"Unnamed: 0",subject,email_body\r\n\r\n1,,"a\r\n\r\nb ""c"" \\"\r\n'
    '1,"N/A", NA\r\n2,x,"<NA>"\r\n,y,z\r\n3,z\r\n',
    "\nemail_body,true_label,Unnamed: 0\nSadly no.,,-4\nHello,interview,5\nHello,interview,5\nHi,x,6,7\n \n",
    "Unnamed: 0,week,date_only,parsed_datetime,email_body\n"
    "1,+7,2025-02-30,2025-03-09 02:30:00,a\n2,99999999999,2025-1-2,2025-01-02 24:00:00,b\n"
    "3,007,2025-01-02,2025-01-02T03:04:05,c\n4.0,1,,,d\n99999999999999999999,1,,,e",
    "Unnamed: 0,sender\n1,desk@firm.example\n",
]

_UNIT_VECTOR = [1.0] + [0.0] * 63
_EMBEDDINGS = [
    (None, 1),
    ([], 1),
    ([0.0] * 64, 1),
    ([float("nan")] + [1.0] * 63, 2),
    ([None] + [1.0] * 63, 2),
    ([1.0] * 65, 3),
    (_UNIT_VECTOR, None),
    (_UNIT_VECTOR, 50),
    ([-value for value in _UNIT_VECTOR], 50),
    (_UNIT_VECTOR, 61),
    (_UNIT_VECTOR, 60),
]

EDGE_CASE_ROWS = {
    "emails": _EMAILS,
    "synthetic_emails": [
        row | {"true_label": ["unrelated", "Other"][row["email_id"] % 2]}
        for row in _EMAILS
    ],
    "email_feed": [
        _make_delivery(2, 4, 0),
        _make_delivery(1, 4, 5),
        _make_delivery(3, 0, 10),
        _make_delivery(3, 0, 10),
        _make_delivery(4, 500, 0),
        _make_delivery(6, 500, 5),
        _make_delivery(7, 7, 3),
    ],
    "email_logits": _CALLS,
    "synthetic_logits": _CALLS,
    "email_files": [
        {"file_id": FIRST_ID + i, "file_name": "odd.csv", "csv_text": text}
        for i, text in enumerate(_CSV_TEXTS)
    ],
    "rule_phrases": [
        {
            "phrase_id": FIRST_ID + i,
            "label": label,
            "tier": "medium",
            "phrase": phrase,
            "weight": 0.5,
        }
        for i, (label, phrase) in enumerate(
            [
                ("spam", "dear "),
                ("rejection", "sadly"),
                ("interview", "Tell us"),
                ("interview", 'the "caf\u00e9 l'),
            ]
        )
    ],
    "candidate_labels": [],
    "pages": [
        {"page_id": FIRST_ID + i, "html": html}
        for i, html in enumerate(
            [None, "", "a <b\n>c</b> &amp; &#x27;&caf\u00e9; &; <> <<i> d < e"]
        )
    ],
    "embeddings": [
        {"vec_id": FIRST_ID + i, "embedding": vector, "label": label}
        for i, (vector, label) in enumerate(_EMBEDDINGS)
    ],
}
