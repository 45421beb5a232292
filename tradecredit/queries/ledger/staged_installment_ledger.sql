SELECT * FROM installment_ledger
