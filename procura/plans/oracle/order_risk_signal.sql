-- uses _records
SELECT source_system, po_id, risk_signal AS supplied_risk_signal, risk_signal_derived AS risk_signal FROM keyed
