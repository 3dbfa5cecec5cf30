-- The mean of a group to the cent, halves away from zero, worked out in whole millionths.
sign(sum($column))
    * (((abs(sum($column)) * 1000000)::HUGEINT + count($column) * 5000) // (count($column) * 10000))
    / 100
