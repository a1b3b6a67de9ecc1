SELECT LoanID, Date,
  Date > DATE '2021-12-31' - 30 AND Date <= DATE '2021-12-31' AS is_time_window_30d,
  Date > DATE '2021-12-31' - 60 AND Date <= DATE '2021-12-31' AS is_time_window_60d,
  Date > DATE '2021-12-31' - 90 AND Date <= DATE '2021-12-31' AS is_time_window_90d
FROM joined
