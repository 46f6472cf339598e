-- uses: report_day, supplier_totals_of_report_day
SELECT * FROM supplier_totals_of_report_day
