SELECT seq, ticker, date, prediction, probability, outcome, correct FROM ${judged_predictions}
