"""Per-atom contributions to octanol/water logP (Wildman and Crippen 1999), as SQL over the atom table.

Each element has a CASE expression that selects the paper's atom type, using placeholders such as ``$C1`` and ``$H2``.
"""

from string import Template

from brinelab.molecules.atoms import ANY_AROMATIC, has
from brinelab.molecules.elements import SYMBOLS

# The published contribution of each atom type.
_TABLE = """
    C1 0.1441    C2 0.0       C3 -0.2035   C4 -0.2051   C5 -0.2783   C6 0.1551    C7 0.0017    C8 0.08452
    C9 -0.1444   C10 -0.0516  C11 0.1193   C12 -0.0967  C13 -0.5443  C14 0.0      C15 0.2450   C16 0.1980
    C17 0.0      C18 0.1581   C19 0.2955   C20 0.2713   C21 0.1360   C22 0.4619   C23 0.5437   C24 0.1893
    C25 -0.8186  C26 0.2640   C27 0.2148   CS 0.08129
    H1 0.1230    H2 -0.2677   H3 0.2142    H4 0.2980    HS 0.1125
    N1 -1.0190   N2 -0.7096   N3 -1.0270   N4 -0.5188   N5 0.08387   N6 0.1836    N7 -0.3187   N8 -0.4458
    N9 0.01508   N10 -1.950   N11 -0.3239  N12 -1.119   N13 -0.3396  N14 0.2887   NS -0.4806
    O1 0.1552    O2 -0.2893   O3 -0.0684   O4 -0.4195   O5 0.0335    O6 -0.3339   O7 -1.189    O8 0.1788
    O9 -0.1526   O10 0.1129   O11 0.4833   O12 -1.326   OS -0.1188
    F 0.4202     Cl 0.6895    Br 0.8456    I 0.8857     Hal -2.996
    P 0.8612     S1 0.6482    S2 -0.0024   S3 0.6237    Me1 -0.3808  Me2 -0.0025
""".split()
CONTRIBUTIONS = {
    atom_type: f"{value}D" for atom_type, value in zip(_TABLE[::2], _TABLE[1::2])
}

ALKALI_METALS = ("Li", "Na", "K", "Rb", "Cs")
MAIN_GROUP_METALS = tuple(
    "Be Mg Ca Sr Ba B Al Ga In Tl Si Ge Sn Pb As Sb Bi Se Te Po".split()
)
TRANSITION_METALS = (*SYMBOLS[20:30], *SYMBOLS[38:48], *SYMBOLS[71:80])

HAS_AROMATIC_NEIGHBOUR = has("near", ANY_AROMATIC)

AROMATIC_CARBON = f"""CASE
    WHEN hydrogens > 0 THEN $C18
    WHEN n_aromatic > 2 THEN $C19
    WHEN {has("near_single", ANY_AROMATIC)} THEN $C20
    WHEN {has("near_single", "C")} THEN $C21
    WHEN {has("near_single", "N")} THEN $C22
    WHEN {has("near_single", "O")} THEN $C23
    WHEN {has("near_single", "S")} THEN $C24
    WHEN {has("near_single", "F")} THEN $C14
    WHEN {has("near_single", "Cl")} THEN $C15
    WHEN {has("near_single", "Br")} THEN $C16
    WHEN {has("near_single", "I")} THEN $C17
    WHEN {has("near_single", "P X")} THEN $C13
    WHEN {has("near_double", "C N O")} THEN $C25
    ELSE $CS END"""

SATURATED_CARBON = f"""CASE
    WHEN {HAS_AROMATIC_NEIGHBOUR} THEN CASE hydrogens
        WHEN 3 THEN if({has("near", "c")}, $C8, $C9) WHEN 2 THEN $C10 WHEN 1 THEN $C11 ELSE $C12 END
    WHEN {has("near", "N O P S F Cl Br I")} THEN if(hydrogens > 1, $C3, $C4)
    WHEN {has("near", "X")} THEN $C27
    ELSE if(hydrogens > 1, $C1, $C2) END"""

CARBON = f"""hydrogens * $H1 + CASE
    WHEN aromatic THEN {AROMATIC_CARBON}
    WHEN degree + hydrogens = 4 THEN {SATURATED_CARBON}
    WHEN {has("near_double", "N O P S F Cl Br I X")} THEN $C5
    WHEN n_double > 0 THEN if({HAS_AROMATIC_NEIGHBOUR}, $C26, $C6)
    WHEN n_triple > 0 AND degree + hydrogens = 2 THEN $C7
    ELSE $CS END"""

NITROGEN = f"""hydrogens * $H3 + CASE
    WHEN aromatic THEN CASE WHEN charge = 0 THEN $N11 WHEN charge > 0 THEN $N12 ELSE $NS END
    WHEN charge < 0 THEN $N14
    WHEN charge > 0 THEN CASE
        WHEN hydrogens > 3 THEN $NS
        WHEN hydrogens > 0 THEN $N10
        WHEN degree > 2 OR {has("near_double", "C")} THEN $N13
        ELSE $N14 END
    WHEN n_triple > 0 THEN $N9
    WHEN n_double > 0 THEN if(hydrogens = 1, $N5, $N6)
    WHEN degree = 0 OR degree + hydrogens != 3 THEN $NS
    WHEN {HAS_AROMATIC_NEIGHBOUR} THEN CASE hydrogens WHEN 2 THEN $N3 WHEN 1 THEN $N4 ELSE $N8 END
    ELSE CASE hydrogens WHEN 2 THEN $N1 WHEN 1 THEN $N2 ELSE $N7 END END"""

HYDROXYL_HYDROGEN = f"""CASE
    WHEN {has("near", "N n")} THEN $H3
    WHEN {has("near", "O S")} OR {has("near", "C")} AND {has("far_double", "C N O S c n")} THEN $H4
    ELSE $H2 END"""

CARBONYL_OXYGEN = f"""CASE
    WHEN NOT {has("far", "H C c")} THEN $O11
    WHEN {has("far", ANY_AROMATIC)} THEN $O10
    ELSE $O9 END"""

OXYGEN = f"""CASE
    WHEN aromatic THEN $O1
    WHEN hydrogens > 0 THEN $O2 + hydrogens * {HYDROXYL_HYDROGEN}
    WHEN degree > 1 THEN if({HAS_AROMATIC_NEIGHBOUR}, $O4, $O3)
    WHEN {has("near", "N n")} OR {has("near_double", "O o")} THEN $O5
    WHEN {has("near", "S s")} THEN $O6
    WHEN charge < 0 AND degree = 1 THEN if({has("near", "C")} AND {has("far_double", "O")}, $O12, $O7)
    WHEN {has("near_double", "c")} THEN $O8
    WHEN {has("near_double", "C")} THEN {CARBONYL_OXYGEN}
    ELSE $OS END"""

# A hydrogen bonded to a heavy atom is already counted with that atom. Elements that the paper doesn't
# cover contribute zero, so every valid structure gets a value.
OTHER_ELEMENTS = f"""if(element = 'H',
    CASE WHEN degree > 0 THEN 0D WHEN hydrogens = 0 THEN $HS ELSE (1 + hydrogens - hydrogen_rows) * $H1 END,
    hydrogens * $H2 + CASE
        WHEN element = 'S' THEN CASE
            WHEN aromatic THEN $S3 WHEN charge != 0 OR {has("near_double", "N O P S")} THEN $S2 ELSE $S1 END
        WHEN charge != 0 AND element IN ('F', 'Cl', 'Br', 'I') OR charge = 1 AND element IN {ALKALI_METALS} THEN $Hal
        WHEN element = 'F' THEN $F
        WHEN element = 'Cl' THEN $Cl
        WHEN element = 'Br' THEN $Br
        WHEN element = 'I' THEN $I
        WHEN element = 'P' THEN $P
        WHEN element IN {ALKALI_METALS + MAIN_GROUP_METALS} THEN $Me1
        WHEN element IN {TRANSITION_METALS} THEN $Me2
        ELSE 0D END)"""

# Use one term per element group to keep every generated method small enough for the JVM to compile.
LOGP_TERMS = [
    f"if({condition}, {Template(sql_template).substitute(CONTRIBUTIONS)}, 0D)"
    for condition, sql_template in {
        "element = 'C'": CARBON,
        "element = 'N'": NITROGEN,
        "element = 'O'": OXYGEN,
        "element NOT IN ('C', 'N', 'O')": OTHER_ELEMENTS,
    }.items()
]
