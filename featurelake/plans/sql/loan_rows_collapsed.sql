SELECT DISTINCT LoanID, PartyId, Country, Rating FROM joined
