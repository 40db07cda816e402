"""DataFrame operators: indicators, momentum, labels, preparation, models, evaluation, ranking, reports."""
