-- The stream must end where the batch rule does.
FROM ${accrual_alert}
