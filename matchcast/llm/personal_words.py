"""Word lists that tell the personal data tagger what a capitalised word usually is."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

# Common given names and family names from many countries.
_GIVEN_NAMES = """
    Aaron Adam Ahmed Aisha Alan Alejandro Alex Alexander Ali Alice Amanda Amir Amy Ana Andrea Andrew
    Angela Anna Anne Anthony Antonio Arjun Ashley Barbara Benjamin Betty Bob Brian Camille Carlos
    Carmen Carol Catherine Charles Charlotte Chloe Chris Christine Christopher Claire Daniel David
    Deborah Diana Diego Dmitri Donald Donna Edward Elena Elizabeth Emily Emma Eric Ethan Eva Fatima
    Francesca Gary George Giovanni Hannah Hans Hassan Helen Henry Hiroshi Ibrahim Isabel Isabella
    Ivan Jack Jacob James Jane Jason Jean Jeffrey Jennifer Jessica Joe John Jonathan Jorge Jose José
    Joseph Joshua Juan Julia Julie Karen Kate Katherine Kenneth Kevin Kimberly Klaus Laura Lauren
    Liam Linda Lisa Lucas Lucy Luis Marco Margaret Maria Marie María Mary Matthew Megan Mei Melissa
    Michael Michelle Miguel Mike Mohammed Muhammad Nancy Natalia Nicholas Nicole Nina Noah Olga
    Oliver Olivia Omar Pablo Patricia Patrick Paul Pedro Peter Pierre Priya Rachel Rahul Raj Rebecca
    Richard Robert Ryan Samantha Samuel Sandra Sara Sarah Scott Sergei Sharon Simon Sofia Sophia
    Sophie Stefan Stephanie Stephen Steve Steven Susan Thomas Timothy Tom Wei William Wolfgang Yuki
"""
_FAMILY_NAMES = """
    Adams Allen Alvarez Anderson Bailey Becker Bennett Bernard Brown Campbell Carter Chang Chen Choi
    Clark Cohen Collins Cooper Costa Cruz Davies Davis Diaz Doe Dubois Dupont Durand Edwards Evans
    Fernandez Fischer Flores Garcia García Gomez Gonzalez Gupta Hansen Harris Hernandez Hoffmann
    Huang Hughes Ivanov Jackson Jensen Johnson Jones Kelly Khan Kim Kowalski Kumar Laurent Lee Lewis
    Li Liu Lopez Martin Martinez Meyer Miller Mitchell Moore Moreau Morgan Morris Murphy Müller
    Nakamura Nelson Nguyen Novak Ortiz Parker Patel Perez Peterson Petrov Phillips Ramirez Reyes
    Rivera Roberts Robinson Rodriguez Rogers Rossi Ruiz Russo Sanchez Santos Sato Schmidt Schneider
    Shah Sharma Silva Singh Smith Stewart Sullivan Suzuki Tanaka Taylor Thompson Torres Tran Turner
    Wagner Walker Wang Watson Weber Williams Wilson Wong Wright Wu Yamamoto Yang Zhang Zhao Zhou
"""
# Street types and their abbreviations.
_STREET_SUFFIXES = (
    "Street St Avenue Ave Road Rd Lane Drive Boulevard Blvd Way Court Place Terrace"
)
# Titles and greetings that usually precede a name.
_SALUTATIONS = """
    Ask Contact Dear Doctor Dr Frau Hello Herr Hi Madame Meet Miss Monsieur Mr Mrs Ms President Prof
    Professor Señor Señora Sir Tell Thanks
"""
# Common words that often start a sentence or appear in headings, titles and organisation names.
_COMMON_WORDS = """
    A About After Airport All An And Association At Award Bank Before But By Call Center Chapter
    City Class College Committee Company Corporation Council County Customer Data Department Email
    Error Every Example Exception False Figure File For Foundation Friday From Function Group
    Hospital Hotel If In Inc Institute International It Library License Ltd Method Module Monday
    Museum National New None Note Object Office On Our Please Prize Saint San Saturday School
    Section Service Since States Sunday Support System Table Team Thank That The Then This Thursday
    To Today Tomorrow True Tuesday Type United University Value We Wednesday When With Yesterday
"""


class Lexicon(NamedTuple):
    """Word classes, matched case-insensitively. A word in several classes gets the first one."""

    given_names: Sequence[str] = tuple(_GIVEN_NAMES.split())
    family_names: Sequence[str] = tuple(_FAMILY_NAMES.split())
    streets: Sequence[str] = tuple(_STREET_SUFFIXES.split())
    salutations: Sequence[str] = tuple(_SALUTATIONS.split())
    common_words: Sequence[str] = tuple(_COMMON_WORDS.split())
