"""Tokenize and normalize job titles to extract the words that identify the role."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirestrata.functions.text import WORD_CHARACTERS, extract_words

# English and French stop words: seniority levels, work arrangements and function words.
TITLE_STOP_WORDS = (
    "senior sr junior jr lead principal principale staff intermediate intermediaire associate entry mid level "
    "intern stagiaire apprentice trainee graduate i ii iii iv remote hybrid teletravail "
    "a an and for in of the au aux d de des du en et l la le les"
).split()
# Seniority terms that are part of the role name when they follow a single word, as in 'Sales Associate'.
LEVELS_AS_NOUNS = ("associate", "lead", "principal", "staff")

# Common English job title words mapped to their French equivalents, with accents removed.
FRENCH_WORDS = {
    "accountant": "comptable",
    "administrator": "administrateur administratrice",
    "analyst": "analyste",
    "architect": "architecte",
    "cloud": "infonuagique",
    "coordinator": "coordonnateur coordonnatrice",
    "customer": "clientele",
    "data": "donnees",
    "designer": "concepteur conceptrice",
    "developer": "developpeur developpeuse",
    "director": "directeur directrice",
    "engineer": "ingenieur ingenieure",
    "manager": "gestionnaire responsable",
    "network": "reseau reseaux",
    "product": "produit produits",
    "programmer": "programmeur programmeuse",
    "project": "projet projets",
    "representative": "representant representante conseiller conseillere",
    "sales": "vente ventes",
    "scientist": "scientifique",
    "security": "securite",
    "software": "logiciel logiciels",
    "specialist": "specialiste",
    "support": "soutien",
    "systems": "systeme systemes",
    "technician": "technicien technicienne",
    "warehouse": "entrepot",
    "worker": "prepose preposee",
}

_ACCENTED = "àâäçéèêëîïôöùûü"
_PLAIN = "aaaceeeeiioouuu"
# A requisition code is any token containing three consecutive digits.
_REQUISITION_CODE = r"\b\w*\d{3}\w*"
# Tokens keep trailing '+' and '#' characters to distinguish 'C++' from 'C#'.
_ROLE_WORD = f"[{WORD_CHARACTERS}]+(?:[+#]+(?![{WORD_CHARACTERS}]))?"
_BRACKETED_REMARK = r"\([^()]*\)|\[[^\[\]]*\]"
_SEPARATOR = r"[,|:;]|\h[-–—]\h"


def tokenize_title(title: Column | str) -> Column:
    """Split a title into lowercase tokens, dropping requisition codes since they have no predictive value."""
    return extract_words(F.regexp_replace(F.lower(title), _REQUISITION_CODE, " "))


def split_title_parts(title: Column | str) -> Column:
    """Split a title on separators such as commas and dashes into arrays of English tokens without stop words.

    'Sr. Analyste de données, Billing (Remote) #R1234' returns [[data, analyst], [billing]]. French puts the head
    noun first, so token order is reversed in parts that contain French words.
    """
    translations = {
        french: english
        for english, words in FRENCH_WORDS.items()
        for french in words.split()
    }
    translation_map = F.from_json(
        F.lit(json.dumps(translations)), "map<string, string>"
    )
    stop_words = F.split(F.lit(" ".join(TITLE_STOP_WORDS)), " ")

    def normalize_part(part: Column) -> Column:
        tokens = F.array_except(part, stop_words)
        last_token = F.try_element_at(part, F.lit(-1))
        ends_in_noun = (F.size(tokens) == 1) & last_token.isin(*LEVELS_AS_NOUNS)
        tokens = F.when(ends_in_noun, F.array_append(tokens, last_token)).otherwise(
            tokens
        )
        translated = F.transform(
            tokens, lambda word: F.coalesce(translation_map[word], word)
        )
        return F.when(
            F.arrays_overlap(part, F.map_keys(translation_map)), F.reverse(translated)
        ).otherwise(translated)

    cleaned = F.regexp_replace(
        F.translate(F.lower(title), _ACCENTED, _PLAIN),
        f"{_BRACKETED_REMARK}|{_REQUISITION_CODE}",
        " ",
    )
    parts = F.transform(
        F.split(cleaned, _SEPARATOR),
        lambda part: F.regexp_extract_all(part, F.lit(_ROLE_WORD), 0),
    )
    return F.filter(
        F.transform(parts, normalize_part), lambda words: F.array_size(words) > 0
    )


def build_role_key(words: Column | str) -> Column:
    """Build a key that ignores word order, so that 'Director of Sales' matches 'Sales Director'."""
    return F.array_join(F.sort_array(F.array_distinct(words)), " ")
