round(sum($column), 2)::DOUBLE
