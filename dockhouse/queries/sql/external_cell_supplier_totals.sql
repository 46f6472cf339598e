-- uses: report_cell, supplier_totals_of_report_cell
SELECT * FROM supplier_totals_of_report_cell
