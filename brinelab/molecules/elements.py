"""Element data needed to compute molecular descriptors."""

# Standard atomic weights, ordered by atomic number; "-" marks an element with no standard weight.
_PERIODIC_TABLE = """
    H 1.008    He 4.003   Li 6.941   Be 9.012   B 10.812   C 12.011   N 14.007   O 15.999   F 18.998   Ne 20.180
    Na 22.990  Mg 24.305  Al 26.982  Si 28.086  P 30.974   S 32.067   Cl 35.453  Ar 39.948  K 39.098   Ca 40.078
    Sc 44.956  Ti 47.867  V 50.942   Cr 51.996  Mn 54.938  Fe 55.845  Co 58.933  Ni 58.693  Cu 63.546  Zn 65.38
    Ga 69.723  Ge 72.630  As 74.922  Se 78.971  Br 79.904  Kr 83.798  Rb 85.468  Sr 87.62   Y 88.906   Zr 91.224
    Nb 92.906  Mo 95.95   Tc -       Ru 101.07  Rh 102.906 Pd 106.42  Ag 107.868 Cd 112.41  In 114.818 Sn 118.71
    Sb 121.760 Te 127.60  I 126.904  Xe 131.293 Cs 132.905 Ba 137.327 La 138.905 Ce 140.116 Pr 140.908 Nd 144.242
    Pm -       Sm 150.36  Eu 151.964 Gd 157.25  Tb 158.925 Dy 162.500 Ho 164.930 Er 167.259 Tm 168.934 Yb 173.045
    Lu 174.967 Hf 178.49  Ta 180.948 W 183.84   Re 186.207 Os 190.23  Ir 192.217 Pt 195.084 Au 196.967 Hg 200.59
    Tl 204.383 Pb 207.2   Bi 208.980 Po -       At -       Rn -       Fr -       Ra -       Ac -       Th 232.038
    Pa 231.036 U 238.029  Np -       Pu -       Am -       Cm -       Bk -       Cf -       Es -       Fm -
    Md -       No -       Lr -       Rf -       Db -       Sg -       Bh -       Hs -       Mt -       Ds -
    Rg -       Cn -       Nh -       Fl -       Mc -       Lv -       Ts -       Og -
""".split()

SYMBOLS = tuple(_PERIODIC_TABLE[::2])
ATOMIC_NUMBERS = {symbol: number for number, symbol in enumerate(SYMBOLS, 1)}
ATOMIC_WEIGHTS = {
    symbol: float(weight)
    for symbol, weight in zip(SYMBOLS, _PERIODIC_TABLE[1::2])
    if weight != "-"
}

# The SMILES organic subset (elements allowed without brackets) and the valences used to assign implicit hydrogens.
VALENCES = {
    "B": (3,),
    "C": (4,),
    "N": (3,),
    "O": (2,),
    "P": (3, 5),
    "S": (2, 4, 6),
    "F": (1,),
    "Cl": (1,),
    "Br": (1,),
    "I": (1,),
}
