-- Passing through a decimal restores an exact half that the double only comes close to.
round($1::DECIMAL(30, 9), 2)::DOUBLE
