-- The fraction $1, a list of numerator and denominator, as the nearest integer; halves go to even.
sign($1[1]) * (
    abs($1[1]) // $1[2]
    + (2 * (abs($1[1]) % $1[2]) + abs($1[1]) // $1[2] % 2 > $1[2])::INTEGER
)
