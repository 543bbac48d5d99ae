-- Weekly traffic with its period label.
SELECT *, strftime(week_start, '%B %d - ') || strftime(week_start + 6, '%B %d, %Y') AS report_date
FROM ${weekly_traffic}
