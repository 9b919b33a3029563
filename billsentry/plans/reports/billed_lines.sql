-- Current lines with the vendor and date of their current header.
SELECT l.*, canonical_vendor_id, invoice_date FROM current_lines l JOIN current_headers USING (invoice_id)
