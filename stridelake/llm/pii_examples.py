"""Synthetic training data for the PII tagger, for corpora without annotations.

Synthetic PII and hard negatives are inserted into snippets sampled from the corpus, so the tagger
also learns what its ordinary text looks like. Manually labelled rows can be appended to the result.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substr,
    xxhash64,
)

from stridelake.llm.examples import sample_by_hash
from stridelake.llm.pii_patterns import Span, find_pattern_spans

# Template placeholders: # is a digit, ^ an uppercase letter, ~ a hex digit, ? a letter or digit,
# * a word and & a capitalised word. Alternatives are separated by "|".
# Each kind maps to (standalone templates, templates that require a context cue, context cues).
_PII_TEMPLATES = {
    "email": (
        "*.*@*.com|*##@*.*.org|* [at] * [dot] com|*(at)*.net|*.* at * dot org|*[at]*.de|* @ *.fr",
        "",
        "email:|write to|e-mail|courriel :|correo",
    ),
    "ip": (
        "1##.##.1##.#|##.1##.##.2#|2001:db8:~~~~::~~~~|fe80::~~~:~~~~:~~~~:~~~"
        "|2001:0db8:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
        "",
        "IP|from|host",
    ),
    "card": (
        "4###############|5### #### #### ####|4###-####-####-####|4###.####.####.####",
        "",
        "card|Visa|carte|Karte|tarjeta",
    ),
    "phone": (
        "+1 (###) ###-####|+## ## #### ####|(###) ###-####|###-###-####|###.###.####"
        "|0# ## ## ## ##|0###/#######",
        "0##########|0## #### ####|6## ### ###|###-####",
        "call|call me at|Tel.|phone:|mobile|Telefon:|téléphone :|teléfono",
    ),
    "name": (
        "",
        "& &|& &|& ^. &|& &-&|& & &",
        "my name is|Name:|Mr.|Mrs.|Ms.|Dr.|Prof.|Dear|signed by|patient|Herr|Frau|ich heiße"
        "|Monsieur|Madame|je m'appelle|Señor|Señora|me llamo",
    ),
    "address": (
        "### & Street|## & Road|#### & & Avenue|## & Lane, & #####|## rue &|# avenue de la &"
        "|& Straße ##, ##### &|Calle & ##",
        "&straße ##|&weg #, ##### &|### & St",
        "lives at|address:|ship to|Adresse:|dirección:",
    ),
    "id_number": (
        "###-##-####",
        "^########|########^|#########|### ## ####",
        "SSN|social security number|passport|passport no.|Ausweis|DNI",
    ),
    "iban": (
        "^^## #### #### #### #### ##|^^####################|^^## ^^^^ #### #### #### ##",
        "",
        "IBAN|account",
    ),
    "birth_date": (
        "",
        "19##-0#-1#|1#/0#/19##|2#.0#.19##|# & 19##",
        "born on|born|DOB:|date of birth:|geboren am|née le|nacido el",
    ),
    "secret": (
        f"sk_{'?' * 32}|tok_{'?' * 24}",
        f'{"~" * 32}|"{"~" * 40}"|"{"~" * 40}"|{"?" * 24}|"{"?" * 36}"',
        "token =|token =|token:|api_key =|secret:|password =|Bearer",
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    "& &|& & &|the & of &|in &|&. &|20##-0#-1#|on 1#/0#/19##|2#.0#.20##|# & 19##|version #.#"
    "|v#.##.#|##.##|$#,###.##|1#:3#:0#|19##-20##|## *|### * *|room ###|order #########"
    f"|ISBN 978-#-##-######-#|commit {'~' * 40}|md5 {'~' * 32}|https://*.com/*|www.*.org|at * *"
    "|^^-####|## ## ###|@*|* = ##|19##|in 20##|#####"
)
# Hard negatives that repeat a word or word shape, as in headings, menus and spam.
_RUN_PROBABILITY = 0.15
# Hard negatives consisting of a context cue, or its trailing words, followed by ordinary text.
_DISTRACTOR_CUE_PROBABILITY = 0.2
# Hard negatives of short random strings, so the tagger does not label every rare shape a secret.
_NOISE_PROBABILITY = 0.25
_NOISE_CHARACTERS = string.ascii_letters + string.punctuation + "0123456789    §€©→😀"
_SNIPPET_CHARACTERS = 110


def bootstrap_examples(
    documents: DataFrame, num_examples: int = 3_000, seed: int = 0
) -> DataFrame:
    """Generate ``num_examples`` (text, spans) rows from up to that many documents, one snippet each.

    Words that may be real PII are removed so the tagger does not learn them as negatives. If the
    corpus has no usable text, snippets of random words are used instead.
    """
    rng = random.Random(seed)
    text = make_valid_utf8(coalesce("text", lit("")))
    max_start = greatest(length(text) - _SNIPPET_CHARACTERS // 2, lit(1))
    start = (pmod(xxhash64("doc_id", lit(seed)), max_start) + 1).cast("int")
    doc_snippets = documents.select(
        "doc_id", substr(text, start, lit(_SNIPPET_CHARACTERS)).alias("cut")
    )
    sampled = (
        sample_by_hash(doc_snippets, "doc_id", num_examples, documents.count())
        .toArrow()["cut"]
        .to_pylist()
    )
    snippets = sorted(filter(None, map(_strip_potential_pii, sampled)))
    snippets = snippets or [
        _fill_template("& * * *, * * *. & *", rng) for _ in range(num_examples)
    ]
    rows = [
        generate_labelled_example(snippets[i % len(snippets)], rng)
        for i in range(num_examples)
    ]
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    schema = pa.schema({"text": pa.string(), "spans": pa.list_(span_type)})
    return documents.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema))


def generate_labelled_example(snippet: str, rng: random.Random) -> dict:
    """Build an example by inserting two synthetic values (PII or hard negatives) between words."""
    text, spans = snippet, find_pattern_spans(snippet)
    for kind in rng.sample([*_PII_TEMPLATES, *[None] * len(_PII_TEMPLATES)], 2):
        cue, value = _generate_synthetic_pii(kind, rng)
        boundaries = [match.start() for match in re.finditer(r"^|\s|$", text)]
        valid_positions = [
            pos
            for pos in boundaries
            if not any(s.start - 30 < pos < s.end + 2 for s in spans)
        ]
        pos = rng.choice(valid_positions or [len(text)])
        prefix = text[:pos] + " " * (pos > 0) + cue
        insertion = (
            prefix[pos:]
            + value
            + rng.choice(["", "", "", ".", ",", "!"])
            + " " * (pos == 0)
        )
        shift = len(insertion)
        spans = [
            Span(k, start + shift, end + shift) if start >= pos else Span(k, start, end)
            for k, start, end in spans
        ]
        if kind:
            is_quoted = value.startswith('"')
            spans.append(
                Span(
                    kind, len(prefix) + is_quoted, len(prefix) + len(value) - is_quoted
                )
            )
        text = text[:pos] + insertion + text[pos:]
    return {"text": text, "spans": [span._asdict() for span in spans]}


def _strip_potential_pii(snippet: str) -> str:
    """Remove words that contain an @ sign or at least three digits."""
    return re.sub(r"(?<!\S)(?=\S*@|(?:[^\s\d]*\d){3})\S+ ?", "", snippet)


def _generate_synthetic_pii(kind: str | None, rng: random.Random) -> tuple[str, str]:
    def choose_option(options: str) -> str:
        return rng.choice(options.strip("|").split("|"))

    if kind is None and rng.random() < _RUN_PROBABILITY:
        template = choose_option("&|&|&,|*|at|^^^")
        run_length = rng.randint(3, 14)
        words = [
            _fill_template(template, rng) for _ in range(rng.choice([1, run_length]))
        ]
        return "", " ".join((words * run_length)[:run_length])
    if kind is None and rng.random() < _DISTRACTOR_CUE_PROBABILITY:
        cue_words = choose_option(rng.choice([*_PII_TEMPLATES.values()])[-1]).split()
        suffix_template = choose_option(" *| * *|. & *|. &. &|, *| &. & *")
        return " ".join(cue_words[rng.randrange(len(cue_words)) :]), _fill_template(
            suffix_template, rng
        )
    if kind is None and rng.random() < _NOISE_PROBABILITY:
        return "", "".join(rng.choices(_NOISE_CHARACTERS, k=rng.randint(1, 9))).strip()
    if kind is None:
        return "", _fill_template(choose_option(_HARD_NEGATIVE_TEMPLATES), rng)
    standalone_templates, cued_templates, cues = _PII_TEMPLATES[kind]
    if standalone_templates and rng.random() < (0.4 if cued_templates else 0.8):
        return "", _fill_template(choose_option(standalone_templates), rng)
    return f"{choose_option(cues)} ", _fill_template(
        choose_option(f"{standalone_templates}|{cued_templates}"), rng
    )


def _fill_template(template: str, rng: random.Random) -> str:
    charsets = {
        "#": string.digits,
        "^": string.ascii_uppercase,
        "~": string.digits + "abcdef",
        "?": string.ascii_letters + string.digits,
    }

    def expand_placeholder(char: str) -> str:
        if char not in "*&":
            return rng.choice(charsets.get(char, char))
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return word.title() if char == "&" else word

    return "".join(map(expand_placeholder, template))
