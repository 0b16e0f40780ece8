SELECT *, n_best >= 10 AS in_one_dataset FROM value_counts WHERE n_total >= 10
