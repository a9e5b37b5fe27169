"""Fake names and descriptions for synthetic data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, format_string, lit

from shopmill.functions.draws import RowRandom

_GIVEN_NAMES = """
    Abril Adrián Alma Andrés Beatriz Bruno Camila César Dalia Diego Elena Emilio Fabiola Félix
    Gabriela Héctor Inés Iván Jimena Julián Laura Lorenzo Marisol Mateo Nora Óscar Paloma Ramiro
    Rocío Samuel Teresa Ulises
""".split()
_FAMILY_NAMES = """
    Aguilar Arce Bravo Cabrera Cordero Delgado Duarte Escobar Fuentes Galván Guzmán Ibarra Juárez
    Lara Lozano Medina Montes Nava Núñez Ochoa Olvera Pineda Quiroz Ríos Robles Salas Solís Tapia
    Urbina Valdez Vega Zamora
""".split()
_COUNTRIES = """
    Argentina Bolivia Brazil Canada Chile Colombia Cuba Ecuador France Germany Guatemala Honduras
    India Italy Japan Kenya Mexico Morocco Norway Panama Peru Portugal Spain Uruguay
""".split()
_PRODUCT_ADJECTIVES = """
    airy bold compact cosy durable elegant foldable glossy handy heavy modular narrow portable
    reversible rustic silent smooth stackable vintage waterproof
""".split()
_PRODUCT_NOUNS = """
    apron backpack bench bottle brush cabinet charger compass cushion desk flask funnel grill
    hammock headset jar lantern mat pan radio saddle shelf stool teapot torch tray umbrella vase
""".split()

# Reserved example domains, so no generated address can reach a real person.
_EMAIL_DOMAINS = ("example.com", "example.net", "example.org")

_STRIP_ACCENTS_TABLE = str.maketrans("áéíóúñ", "aeioun")


def person_name(draws: RowRandom) -> Column:
    return _random_full_name(draws, " ", str)


def email_address(draws: RowRandom, serial: Column) -> Column:
    """Generate an email address matching ``person_name(draws)``, unique per ``serial``."""
    local_part = _random_full_name(
        draws, ".", lambda name: name.lower().translate(_STRIP_ACCENTS_TABLE)
    )
    return concat(
        local_part,
        serial.cast("string"),
        lit("@"),
        draws.one_of("host", _EMAIL_DOMAINS),
    )


def country(draws: RowRandom) -> Column:
    return draws.one_of("country", _COUNTRIES)


def product_name(draws: RowRandom) -> Column:
    adjective = _random_word(draws, "quality", _PRODUCT_ADJECTIVES, str.capitalize)
    return concat_ws(" ", adjective, draws.one_of("article", _PRODUCT_NOUNS))


def category_name(draws: RowRandom, serial: Column) -> Column:
    """Generate a category name from a capitalised noun and the serial number."""
    noun = _random_word(draws, "article", _PRODUCT_NOUNS, str.capitalize)
    return concat_ws(" ", noun, serial.cast("string"))


def category_description(draws: RowRandom) -> Column:
    adjective = draws.one_of("quality", _PRODUCT_ADJECTIVES)
    noun = draws.one_of("article", _PRODUCT_NOUNS)
    return format_string("Home of the %s %s and more.", adjective, noun)


def _random_full_name(
    draws: RowRandom, separator: str, transform: Callable[[str], str]
) -> Column:
    given_name = _random_word(draws, "given", _GIVEN_NAMES, transform)
    return concat_ws(
        separator, given_name, _random_word(draws, "family", _FAMILY_NAMES, transform)
    )


def _random_word(
    draws: RowRandom, label: str, words: list[str], transform: Callable[[str], str]
) -> Column:
    """Pick a random word. ``transform`` is applied to the word list up front, not per row."""
    return draws.one_of(label, [transform(word) for word in words])
