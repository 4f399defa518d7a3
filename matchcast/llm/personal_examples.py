"""Annotated texts to train the personal data tagger on, for a corpus that has no annotations.

Lines of the corpus show what ordinary text looks like. Sentences with invented personal data are
put between them, along with look-alikes that are not personal.
"""

from __future__ import annotations

import random
import re
import textwrap

from pyspark.sql import DataFrame

from matchcast.llm.batches import sample_passages
from matchcast.llm.personal_patterns import find_pattern_spans
from matchcast.llm.personal_words import Lexicon
from matchcast.operators.frames import create_local_dataframe

EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Placeholders: # is a digit, {word} a capitalised word, {user} a lowercase word and {acronym} an
# uppercase one. The remaining slots are filled from the lexicon.
_ENTITY_FORMATS = {
    "address": [
        "## {word} {street}",
        "### {word} {street}",
        "#### {word} {word} {street}",
    ],
    "phone": [
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0### ### ####",
        "0# ## ## ## ##",
    ],
    "id": ["###-##-####", "###-##-####", "### ## ####", "#########"],
    "email": [
        "{user} at {user} dot com",
        "{user} [at] {user} [dot] org",
        "{user}(at){user}.net",
    ],
}

# Positive templates mark personal data as <kind>; negative templates only resemble personal data.
_POSITIVE_TEMPLATES = """
    My name is <name>.|Contact <name> at <phone>.|Dear <name>,|Regards, <name>|Sincerely, <name>
    Name: <name>|Author: <name>|Patient: <name>|Signed by <name>|Please ask for <name>.|I am <name>
    Mr. <name>|Mrs. <name>|Ms. <name>|Dr. <name>|Prof. <name>|Herr <name>|Frau <name>|Señor <name>
    Monsieur <name>|Madame <name>|Mein Name ist <name>.|Je m'appelle <name>.|Me llamo <name>.
    <name> lives at <address>.|Address: <address>|Send it to <address>, {word}.|<address>
    Call <phone>|call me at <phone>|Phone: <phone>|Tel. <phone>|Mobile <phone>|Fax: <phone>
    SSN <id>|SSN: <id>|social security number is <id>|Passport number <id>|Tax ID: <id>
    Write to <email>|Email: <email>|reach me at <email>
    Written by <person>|Posted by <person>|my colleague <person>|my friend <person>|Cc: <person>
    her husband <person>|his wife <person>|Attn: <person>|Employee: <person>|Full name: <person>
    <person> was born in 19##.|<person>, aged ##,|said <person>.|<person> wrote:|spoke with <person>
    {salutation} <name>|{salutation} <person>,|{salutation} <name>.|{salutation}. <person>
"""
_NEGATIVE_TEMPLATES = """
    the {word} {word} Company|Version #.#|version #.#.#|in 20##|20##-##-##|Order ######|pages ##-##
    ISBN #-###-#####-#|#,###,### items|Chapter ## {word}|Contact us at the office.|Dear customer,
    The name is too long.|Name: {user}|Call it a day.|at ##:##|##.# percent|Regards to all.
    I am here.|look at the dot|under the {word} License|Address the {user} first.|Figure # {word}
    {word} {word} {word}|{word} {word} {word} {word} {word}|{word}. {word}. {word} {word}
    ################|#### #### #### ####|build ###.###.##.#|item #########|+## ###
    the class name {word}|a file named {word}|the {word} {common}|{common} {word}|{common} {common}
    {word} {word} {common}|{common} {word} {word}|{common} {common} {common}|{common} of {word}
    the name {acronym}|{acronym} {word}|{word} {acronym}|{acronym} {acronym}|{acronym} ###
    RFC ### {word} {word}|in {word} {word}|{word} {word}|"{acronym}"|## {word} {word}
    www.{user}.com|see {user}.org|https://{user}.net/{user}|{user}.{user}()|“{word} {word}”
    by its name. {word} {user}|{user}(name) {word}|see also {word} {word}|{word} in {word} {word}
    call {user}(###)|number ###|pages ###-###|{user} at {user} {user}|written in {word}
"""
_CONTEXT_CUE_TEMPLATES = "<listed>|<listed>|<listed>|<address>|<phone>|{word} {word}|{word} {common}|{acronym}"
_NON_PERSON_ENTITY_TEMPLATES = """
    {word}|{word}|{word}|{family}|{acronym}|{common}
    {word} {word}|{word} {word}|{word} {word} {word}
"""
_PART_SEPARATORS = (*" " * 4, *"\n" * 4, "\n\n   ", "   |  ")
_NUMBER_SEPARATORS = (
    ", ",
    ", ",
    ",",
    "_",
    "  ",
    "     ",
    "\n",
    " | ",
    ":",
    "/",
    " x ",
    "' '",
)
_PUNCTUATION_TEMPLATES = (
    "%s|%s|%s|%s,|%s.|%s's|(%s)|to: %s\n|'%s'|\n%s\n---\n|* %s:|[%s]".split("|")
)
_LEXICON_SLOTS = ("{given}", "{family}", "{street}", "{salutation}", "{common}")
_SLOT = re.compile(f"<(name|person|family|listed|{'|'.join(_ENTITY_FORMATS)})>")


def generate_labelled_examples(
    documents: DataFrame, count: int = 2000, max_passages: int = 300, seed: int = 0
) -> DataFrame:
    """Generate ``count`` labelled texts using lines from up to ``max_passages`` passages."""
    generator = _ExampleGenerator(
        "\n".join(sample_passages(documents, max_passages)), seed
    )
    rows = [generator.example() for _ in range(count)]
    return create_local_dataframe(documents.sparkSession, rows, EXAMPLE_SCHEMA)


class _ExampleGenerator:
    def __init__(self, sample_text: str, seed: int):
        self._rng = random.Random(seed)
        self._lexicon = Lexicon()
        lines = [
            part
            for line in sample_text.splitlines()
            for part in textwrap.wrap(line, 160)
        ]
        self._lines = lines or ["and so on"]
        self._words = sorted(
            set(re.findall(r"\b[^\W\d_]{4,14}\b", sample_text.lower()))
        )
        self._words += [
            "".join(self._rng.choices("aeioubdklmnrst", k=7)) for _ in range(5000)
        ]

    def example(self) -> tuple[str, list[tuple]]:
        """Generate one text and its labelled spans."""
        rng = self._rng
        positive = self._sentence(_POSITIVE_TEMPLATES)
        non_person = self._sentence(_NON_PERSON_ENTITY_TEMPLATES)
        sentences = positive, self._sentence(_NEGATIVE_TEMPLATES)
        parts = [
            rng.choice([sentence, self._in_passing(sentence)]) for sentence in sentences
        ]
        parts.append(rng.choice(self._lines))
        # Some entities are recognisable from their format alone, regardless of context.
        prefix = rng.choice(["", "", "", self._filled("{common} ")])
        parts.append(
            self._in_passing(
                self._punctuated(prefix + self._sentence(_CONTEXT_CUE_TEMPLATES))
            )
        )
        # Without context, only the skip edge distinguishes a person from a non-person entity.
        if "<name>" in positive or "<person>" in positive:
            parts += [
                self._in_passing("<family>") for _ in range(rng.choice([0, 0, 1, 2]))
            ]
        for _ in range(rng.choice([0, 1, 1, 1, 2, 2, 3, 5])):
            parts.append(
                self._in_passing(rng.choice([non_person, self._punctuated(non_person)]))
            )
        if rng.random() < 0.3:
            numbers = ("#" * rng.randint(1, 4) for _ in range(rng.randint(2, 6)))
            parts.append(
                self._in_passing(
                    self._filled(rng.choice(_NUMBER_SEPARATORS).join(numbers))
                )
            )
        if rng.random() < 0.3:
            word = rng.choice(parts[2].split(" ")).title()
            line = self._in_passing(non_person)
            repeated_word = rng.choice([" ", " ", ", ", ". "]).join(
                [word] * rng.randint(2, 12)
            )
            parts.append(rng.choice([repeated_word, line.upper(), line.title()]))
        rng.shuffle(parts)

        given_name, family_name = (
            rng.choice(names) if rng.random() < 0.3 else self._filled("{word}")
            for names in (self._lexicon.given_names, self._lexicon.family_names)
        )
        formats = {
            **_ENTITY_FORMATS,
            "name": [*3 * [f"{given_name} {family_name}"], family_name],
            "person": [f"{given_name} {family_name}"],
            "listed": [
                "{given} {family}",
                "{given} {word}",
                "{given} {word}",
                "{word} {family}",
            ],
            "family": [*5 * [family_name], family_name.upper()],
        }
        text, spans = "", []
        template = "".join(part + rng.choice(_PART_SEPARATORS) for part in parts)
        for index, fragment in enumerate(_SLOT.split(template)):
            if index % 2:
                kind = fragment if fragment in _ENTITY_FORMATS else "name"
                fragment = self._filled(rng.choice(formats[fragment]))
                spans.append((kind, len(text), len(text) + len(fragment)))
            text += fragment
        return text, spans + [span[:3] for span in find_pattern_spans(text)]

    def _filled(self, template: str) -> str:
        words_by_slot = dict(zip(_LEXICON_SLOTS, self._lexicon, strict=True))

        def fill_slot(match: re.Match) -> str:
            if match[0] == "#":
                return str(self._rng.randrange(10))
            word = self._rng.choice(words_by_slot.get(match[0], self._words))
            return {"{user}": word, "{acronym}": word[:6].upper()}.get(
                match[0], word.title()
            )

        return re.sub(r"#|\{\w+\}", fill_slot, template)

    def _sentence(self, templates: str) -> str:
        return self._filled(
            self._rng.choice(templates.strip().replace("\n", "|").split("|")).strip()
        )

    def _punctuated(self, mention: str) -> str:
        return self._rng.choice(_PUNCTUATION_TEMPLATES) % mention

    def _in_passing(self, mention: str) -> str:
        context_words = self._rng.choice(self._lines).split(" ")[:8]
        context_words.insert(self._rng.randint(0, len(context_words)), mention)
        return " ".join(context_words)
