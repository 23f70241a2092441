"""Synthetic training data for the PII model, for use when no labelled data is available.

Synthetic PII values and similar-looking non-PII values are inserted into passages from the corpus, so the model
is trained on the same vocabulary and punctuation that it will see at inference time.
"""

import re
from collections.abc import Iterator
from math import ceil
from random import Random
from string import ascii_lowercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.llm.pii_candidates import (
    CONTEXT_CHARS,
    CUES,
    NON_PII_CUES,
    UNITS,
    iban_remainder,
    is_valid,
    luhn_sum,
)
from ordermill.llm.sampling import sample_by_hash

# Placeholders: # is a digit, ! a digit from 2 to 9, % a number up to 255, & a hex digit, ~ a word and ? a check digit.
# Alternative templates are separated by a pipe.
PII_TEMPLATES = {
    "email": "~@~.com|~.~##@~.~.org|~é@~.fr|~ [at] ~ [dot] com|~(at)~.de|~ @ ~.net|~#[AT]~[DOT]org",
    "ip": "%.%.%.%|2001:db8:&&&&::&&&|2&&&:&&&&:&&:&&&&:&&&&:&&&:&&&&:&&&&",
    "card": "4##############?|5### #### #### ###?|4###-####-####-###?|37## ###### ####?|4###.####.####.###?",
    "phone": "+1 (###) ###-####|+!# ## #### ####|+!##########|(!##) ###-####|!##-###-####|0# ## ## ## ##",
    "ssn": "!##-!#-!###",
    "iban": "DE??##################|DE?? #### #### #### #### ##|GB?? WEST #### #### #### ##|BE?? #### #### ####",
}
# Formats that count as PII only when preceded by a context cue.
AMBIGUOUS_TEMPLATES = {
    "phone": "!#########|!##-####|!##.###.####|0## #######",
    "ssn": "!##!#!###|!## !# !###",
}
NON_PII_TEMPLATES = {
    "number": "#######|########|#########|##########|############|#############|################|!##-####",
    "time": "20##-0!-1#|1#.0!.19##|19##-20##|1#:3#:4#",
    "amount": "!# ### ###|!.###.###.###|!####.##|## ## ### # ####|#### #### #### ####",
    "code": "978-#-###-#####-#|%.%.%.%.%|AB##############|~@#.#.#|~@2x.png",
    "hash": f"&&:&&:&&|{'&' * 32}|{'&' * 40}|&&&a################f&&&|a###############&",
}
# Formats that count as non-PII only when preceded by a context cue.
LOOKALIKE_TEMPLATES = "#.#.#.%|!##-###-####|!##-!#-!###"
# Optional text before and after a value, usually empty. A strict regex treats these digits as part of the value.
PREFIX_TEMPLATES = "||||||||%.% |################ "
SUFFIX_TEMPLATES = "||||.|,| 1#/2#| ###| ################"

_LABEL_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_SCHEMA = pa.schema([("text", pa.string()), ("labels", pa.list_(_LABEL_TYPE))])


def generate_synthetic_examples(
    docs: DataFrame,
    n_examples: int = 9000,
    max_documents: int = 500,
    text_col: str = "text",
) -> DataFrame:
    """Generate about ``n_examples`` rows for ``fit_pii_model`` from the ``max_documents`` texts with the lowest hash.

    The output is deterministic for the same texts. Null text is treated as empty, and empty input returns no rows.
    """
    texts = docs.select(F.coalesce(text_col, F.lit("")).alias("text")).withColumn(
        "draw", F.xxhash64("text")
    )
    sampled_hashes = sample_by_hash(
        texts.select("draw").distinct(), ["draw"], max_documents
    )
    examples_per_text = ceil(n_examples / max(sampled_hashes.count(), 1))

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources = [(row["text"], Random(row["draw"])) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(
                [
                    _generate_example(*source)
                    for source in sources
                    for _ in range(examples_per_text)
                ],
                _SCHEMA,
            )

    return (
        texts.join(F.broadcast(sampled_hashes), "draw", "left_semi")
        .distinct()
        .mapInArrow(generate_batches, from_arrow_schema(_SCHEMA))
    )


def _generate_example(source_text: str, rng: Random) -> dict:
    kind, cue, value, suffix = (
        _generate_pii_value(rng) if rng.random() < 0.5 else _generate_non_pii_value(rng)
    )
    insert_at = source_text.rfind(" ", 0, rng.randint(0, len(source_text))) + 1
    prefix = cue + _fill_template(
        " |: | is | number " if cue else PREFIX_TEMPLATES, rng
    )
    left_context = source_text[max(insert_at - CONTEXT_CHARS, 0) : insert_at] + prefix
    return {
        "text": f"{left_context}{value}{suffix} {source_text[insert_at : insert_at + CONTEXT_CHARS]}",
        "labels": [(kind, len(left_context), len(left_context) + len(value))],
    }


def _generate_pii_value(rng: Random) -> tuple[str, str, str, str]:
    kind = rng.choice([*PII_TEMPLATES, "phone"])
    cue = _fill_template(CUES[kind], rng) if rng.random() < 0.5 else ""
    use_ambiguous = cue and kind in AMBIGUOUS_TEMPLATES and rng.random() < 0.5
    templates = (AMBIGUOUS_TEMPLATES if use_ambiguous else PII_TEMPLATES)[kind]
    value = _fill_template(templates, rng)
    while kind == "ssn" and not is_valid(kind, value):
        value = _fill_template(templates, rng)
    return (
        kind,
        cue,
        value,
        _fill_template(SUFFIX_TEMPLATES, rng) if kind != "iban" else "",
    )


def _generate_non_pii_value(rng: Random) -> tuple[None, str, str, str]:
    cue = _fill_template(NON_PII_CUES, rng) if rng.random() < 0.3 else ""
    value = _fill_template(
        rng.choice(
            [*NON_PII_TEMPLATES.values(), *([LOOKALIKE_TEMPLATES] if cue else [])]
        ),
        rng,
    )
    return (
        None,
        cue,
        value,
        (
            " " + _fill_template(UNITS, rng)
            if rng.random() < 0.1
            else _fill_template(SUFFIX_TEMPLATES, rng)
        ),
    )


def _fill_template(templates: str, rng: Random) -> str:
    """Pick one of the pipe-separated templates at random and fill in its placeholders."""
    generators = {
        "#": lambda: rng.choice(digits),
        "!": lambda: rng.choice(digits[2:]),
        "%": lambda: str(rng.randrange(256)),
        "&": lambda: f"{rng.randrange(16):x}",
        "~": lambda: "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9))),
    }
    value = "".join(
        generators[char]() if char in generators else char
        for char in rng.choice(templates.split("|"))
    )
    checksum_input = re.sub(r"\W", "", value.replace("?", "0"))
    if "??" in value:
        return value.replace("??", f"{98 - iban_remainder(checksum_input):02}")
    return (
        value.replace("?", str(-luhn_sum(checksum_input) % 10))
        if "?" in value
        else value
    )
