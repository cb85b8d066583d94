"""Generate synthetic PII sentences for training when no labelled data is available."""

import random
import re
import string

from faresift.llm.semi_crf import Span

# Templates are separated by "|", with the entity in braces. Placeholders: "#" is a digit, "^" an
# uppercase letter, "~" a word, "*" a capitalized word, and "`" a hexadecimal string.
_TEMPLATES = {
    "email": """{~@~.com}|{~.##@~#.~.com}|{~.~@~.org}|mail: {~_~@~.de}|{~ [at] ~ [dot] com}
        |{~(at)~.com}|{~ (at) ~ (dot) org}|{~[at]~[dot]net}|{~.~ [at] ~.com}|{~ @ ~.com}""",
    "ip": "{###.##.#.###}|{##.###.###.##}|host {##.#.#.#}|{###.###.##.#}:####",
    "card": """{################}|{#### #### #### ####}|{####-####-####-####}|{#### ###### #####}
        |card {################}|{####.####.####.####}""",
    "phone": """{+# (###) ###-####}|{+## ## #### ####}|{+## # ## ## ## ##}|{(###) ###-####}
        |{###-###-####}|{###.###.####}|phone: {##########}|tel. {#### ######}|call {###-####}
        |Tel: {### ### ###}|tél. {## ## ## ## ##}|call {(###) ###-####}""",
    "account": """{^^## #### #### #### #### ##}|IBAN {^^####################}|account {##########}
        |IBAN: {^^## ^^^^ #### #### #### ##}|account number {########}|Konto {#########}""",
    "national_id": """{###-##-####}|SSN: {###-##-####}|SSN {#########}|passport {^########}
        |passport number {#########}|DNI {########^}""",
    "birth_date": """born {####-##-##}|born on {##/##/####}|DOB: {##/##/####}
        |geboren am {##.##.####}
        |date of birth: {####-##-##}|born on {# * ####}|born {* ##, ####}|né le {##/##/####}""",
    "address": """{### * Street}|{## * Avenue}|{#### * * Road}|lives at {## * Lane}|{## * Street}
        |{## rue *}|{# avenue * *}|{Calle * ##}|{* Straße ##}|{### * Road}|{### * Avenue}""",
    "name": """Mr. {* *}|Mrs. {* *}|Ms. {*}|Dr. {* *}|Dr. {*}|Prof. {* ^. *}|Mr {*}|Ms. {* *}
        |my name is {* *}|Name: {* *}|Herr {* *}|Frau {*}|Monsieur {* *}|Madame {*}|Señor {* *}""",
    # Hard negatives: text that resembles PII but is not.
    "": """version #|version #.#|v#.##.#|^^ ^^-^^ #.#|*, Version #.#|Copyright #### * *|(c) #### *
        |in ####|####-####|####-##-##|##/##/####|on ##.##.####|# * ####|* ##, ####|##:##|##:##:##
        |$#,###.##|###.##|## %|##|#|###|# ~|## * ~|## *|### * *|#,###,###|page ##-##|#.#########
        |`|token = "`"|^^^^#^^##^^^^^#^^^|~#|ISBN ###-#-##-######-#|order ######|id ##########
        |@~|~ @ ~|~@@@ ~@@@|https://~.com/~/####|the name is ~|name: ~|Dr ~|Herr ~|(####)|[##]""",
}
_COMMON_WORDS = "the and of to is at on in for a number de la le der und que en".split()
_LETTERS = string.ascii_lowercase + "éñü"


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(_LETTERS, k=rng.randint(2, 9)))


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "^": lambda: rng.choice(string.ascii_uppercase),
        "~": lambda: _random_word(rng),
        "*": lambda: _random_word(rng).title(),
        "`": lambda: "".join(rng.choices("0123456789abcdef", k=rng.randint(6, 24))),
    }
    return re.sub("[#^~*`]", lambda match: generators[match[0]](), template)


def _random_filler_words(rng: random.Random) -> list[str]:
    words = []
    for _ in range(rng.randint(0, 4)):
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.4 else _random_word(rng)
        is_new_sentence = words and words[-1][-1] in ".\n"
        suffix = (
            rng.choice([".", ".", ",", ".\n", ":", "###"]) if rng.random() < 0.3 else ""
        )
        words.append(
            (word.title() if is_new_sentence or rng.random() < 0.05 else word) + suffix
        )
    return words


def generate_synthetic_examples(
    per_template: int = 16, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Return `per_template` (text, spans) examples per template, surrounded by filler words."""
    rng, examples = random.Random(seed), []
    for kind, templates in _TEMPLATES.items():
        for template in templates.split("|") * per_template:
            punct = rng.choice(["", "", "", ",", ".", ".\n"])
            suffix = " ".join(_random_filler_words(rng))
            rendered = _fill_template(template.strip(), rng) + punct
            suffix = suffix.capitalize() if "." in punct else suffix
            annotated = " ".join([*_random_filler_words(rng), rendered, suffix])
            spans = (
                [(kind, annotated.index("{"), annotated.index("}") - 1)] if kind else []
            )
            examples.append((re.sub("[{}]", "", annotated), spans))
    return examples
