"""Generate labeled examples for an unlabeled corpus by inserting synthetic PII and hard negatives into its text.

All inserted values are randomly generated, not taken from real people.
"""

import random
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.span_candidates import iban_remainder, luhn_remainder

# Format placeholders: # digit, ~ lowercase letter, ^ uppercase letter, % hex digit, * alphanumeric character.
_ALPHABETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

# Each template is (kind, value formats, context cues that may precede the value).
_PII_TEMPLATES = [
    (
        "email",
        [
            "~~~~.##@~~~~#.example.com",
            "~~~~~ [at] ~~~~ [dot] org",
            "~~~(at)~~~~~.net",
            "~~é~@~ü~~.example",
            "~~~~~ @ ~~~~~.com",
        ],
        ["", "", "mail ", "contact: "],
    ),
    (
        "ip",
        [
            "1##.##.#.1##",
            "##.1##.2#.##",
            "1##[.]##[.]#[.]##",
            "2001:db8:%%%%:%%%%::%%%",
            "2%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
        ],
        ["", "", "host ", "IP: "],
    ),
    (
        "card",
        [
            "################",
            "################",
            "#### #### #### ####",
            "####-####-####-####",
            "####.####.####.####",
            "3### ###### #####",
        ],
        ["", "", "", "card ", "Visa: "],
    ),
    (
        "phone",
        [
            "+# (###) ###-####",
            "+## ### ### ###",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
            "0### #######",
            "0##/#######",
        ],
        ["", "", "call ", "Tel. "],
    ),
    ("phone", ["##########", "### ### ###", "###-####"], ["call ", "phone: ", "fax "]),
    (
        "iban",
        [
            "DE## #### #### #### #### ##",
            "GB##^^^^##############",
            "PL## #### #### #### #### #### ####",
        ],
        ["", "IBAN ", "account "],
    ),
    ("ssn", ["1##-##-####", "5##-##-####", "0##-##-####"], ["", "SSN "]),
    (
        "secret",
        ["%" * 40, "%" * 32, "#" + "*" * 19, "#" + "*" * 39, "#" + "*" * 42 + "="],
        [
            'token = "',
            "api_key=",
            "secret: '",
            "password ",
            "Bearer ",
            'TOKEN!! =!! "',
            'token := "',
        ],
    ),
    (
        "secret",
        ["~~_~~~~_#" + "*" * 23, "~~~_#" + "*" * 35, "^^^^#^^^#^^^^^#^^^^^"],
        ["", "key "],
    ),
]
_NON_PII_TEMPLATES = [
    (
        None,
        [
            "20##-0#-1#",
            "1#.0#.19##",
            "0#/2#/20##",
            "19##-20##",
            "20##-0#-2# 1#:3#:0#",
            "1#:4#:2#",
            "## ### ###",
            "#######.##",
            "#.#########",
            "# ## # ## ## #",
            "17########",
            "17###########",
            "#######",
            "########",
            "~~~~~ @ ~~~~",
            "~~~~@#",
            "~~~~~~~_~~~~~_v#_~~~~",
            "~~~/~~~~/20##/~~~~~-~~~~",
            "~" * 16 + "#",
            "%" * 40,
            "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
            "1#.#.####.###",
            "978-#-###-#####-#",
        ],
        [""],
    ),
    (
        None,
        [
            "################",
            "####-####-####",
            "###-###-####",
            "############",
            "###-##-####",
            "^^##############",
        ],
        ["order ", "invoice no. ", "serial ", "tracking: ", "part "],
    ),
    (
        None,
        ["%" * 40, "%" * 32, "%" * 64],
        ["commit ", 'sha256 = "', "md5: ", "checksum="],
    ),
    (
        None,
        ["#.#.3##.#", "##.#.####.##", "978##########"],
        ["version ", "build ", "ISBN "],
    ),
]
_CONTEXT_CHARS = 120


def generate_synthetic_examples(
    documents_df: DataFrame, num_examples: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate `num_examples` short texts with ground-truth `spans`, using passages from at most that many documents.

    Digits and `@` signs are stripped from the passages because they could be unlabeled PII. An empty corpus yields
    examples with no surrounding passage.
    """
    middle_passage = F.substring(
        "text", (F.length("text") / 2).cast("int"), _CONTEXT_CHARS
    )
    sample_df = documents_df.filter(F.col("text").isNotNull()).select(
        middle_passage.alias("passage")
    )
    # Downsample first so that each partition does not send a full `num_examples` rows to the final merge.
    sample_df = sample_df.filter(
        F.xxhash64("passage") / 2.0**64 + 0.5
        < 2 * num_examples / max(documents_df.count(), 1)
    )
    sample_df = (
        sample_df.orderBy(F.xxhash64("passage"))
        .limit(num_examples)
        .select(F.regexp_replace("passage", "[0-9@]", ""))
    )
    passages = [passage.split() for (passage,) in sample_df.collect()] or [[]]
    rng = random.Random(seed)
    examples = [
        _generate_example(passages[idx % len(passages)], rng)
        for idx in range(num_examples)
    ]
    schema = (
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return documents_df.sparkSession.createDataFrame(examples, schema)


def _generate_example(
    words: list[str], rng: random.Random
) -> tuple[str, list[tuple[str, int, int]]]:
    templates = rng.choice([_PII_TEMPLATES, _NON_PII_TEMPLATES])
    kind, formats, cues = rng.choices(
        templates, [len(formats) for _, formats, _ in templates]
    )[0]
    value = "".join(
        rng.choice(_ALPHABETS.get(char, char)) for char in rng.choice(formats)
    )
    value = _with_check_digits(kind, value) if rng.random() < 0.6 else value
    value = value.upper() if rng.random() < 0.1 else value
    cue = rng.choice(cues)
    insert_idx = rng.randint(0, len(words))
    prefix = " ".join([*words[:insert_idx], cue])
    terminator = (
        cue[-1] if cue.endswith(("'", '"')) else rng.choice(["", "", ".", ",", "!"])
    )
    text = prefix + value + " ".join([terminator, *words[insert_idx:]])
    return text, [(kind, len(prefix), len(prefix) + len(value))] if kind else []


def _with_check_digits(kind: str | None, value: str) -> str:
    """Set valid check digits on a card number or IBAN. Applied to only some examples, as mistyped numbers are PII too."""
    if kind == "card":
        return value[:-1] + str(
            -luhn_remainder("".join(filter(str.isdigit, value[:-1])) + "0") % 10
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + value[4:]):02}{value[4:]}"
    return value
