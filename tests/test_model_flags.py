"""Model-backed flags with fake backends: call counts, gating and error isolation."""

import os

from listing_risk.operators.flags import build_prompts, extract_red_flags

ROWS = [
    ("A long description with mold in the basement",),
    ("Too short",),
    (None,),
    ("Another long description, timeout please",),
    ("A third long description, nothing wrong",),
]


class Replies:
    """A made-up model: fixed replies, a failure on request, and a call log on disk."""

    def __init__(self, log_dir):
        self.log_dir = log_dir

    def __call__(self):
        log_dir = self.log_dir

        def complete(messages, options):
            text = messages[-1]["content"]
            with open(os.path.join(log_dir, f"{os.getpid()}-{abs(hash(text))}"), "a") as out:
                out.write("1")
            if "timeout" in text:
                raise TimeoutError("timeout")
            if "mold" in text:
                return "Risk Keywords: Mold, Water Damage\nBased on the text"
            return "Output: Clean"

        return complete


def test_one_call_per_eligible_row_and_isolated_errors(spark, scratch):
    df = spark.createDataFrame(ROWS, "description_text string")
    flagged = extract_red_flags(df, Replies(scratch)).collect()
    flags = {r.description_text: r.climate_red_flags for r in flagged}
    assert flags == {
        ROWS[0][0]: "Risk  Mold, Water Damage",
        "Too short": "N/A",
        None: "N/A",
        ROWS[3][0]: "Error: timeout",
        ROWS[4][0]: "Clean",
    }
    calls = sum(len(open(os.path.join(scratch, f)).read()) for f in os.listdir(scratch))
    assert calls == 3


def test_prompts_only_for_eligible_rows(spark):
    df = spark.createDataFrame(ROWS + [(" " * 20,)], "description_text string")
    prompts = build_prompts(df, instruction="Say risks.", prefix="Text: ").collect()
    assert len(prompts) == 4
    first = [p for p in prompts if p.description_text == ROWS[0][0]][0]
    assert [(m.role, m.content) for m in first.messages] == [
        ("system", "Say risks."),
        ("user", "Text: " + ROWS[0][0]),
    ]


def test_bounded_parallel_calls_keep_rows(spark, scratch):
    df = spark.createDataFrame(ROWS * 4, "description_text string")
    flagged = extract_red_flags(df, Replies(scratch), max_parallel_calls=2)
    assert flagged.rdd.getNumPartitions() == 2
    assert flagged.count() == len(ROWS) * 4
