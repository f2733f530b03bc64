SELECT month::DATE AS month, budget::DOUBLE AS budget
FROM purchase_budget
WHERE month IS NOT NULL
