"""Default lexicons for AI risk disclosures in English-language filings."""

from docfacts.operators.lexicons import PageClass, Rules, Term
from docfacts.schemas import RISK_PAGE_CLASS

# Terms keyed by (lexicon, label), in order of precedence.
_WORD_LISTS = {
    ("ai", None): (
        "AI, artificial intelligence, machine learning, deep learning, language model,"
        " language models, neural network, neural networks"
    ),
    ("risk", None): "risk, risks, threat, threats, danger, harm, adversely",
    ("strategy", None): "strategy, strategic, roadmap, priority",
    (
        "investment",
        None,
    ): "invest, invests, invested, investing, investment, investments, R&D",
    (
        "category",
        "Operational",
    ): "outage, outages, downtime, disruption, errors, defects, failures",
    (
        "category",
        "Regulatory",
    ): "regulation, regulations, regulatory, regulators, compliance, laws",
    (
        "category",
        "Competitive",
    ): "competition, competitive, competitors, rivals, market share",
    (
        "category",
        "Ethical",
    ): "ethical, bias, biased, unfair, discrimination, misinformation",
    (
        "category",
        "Security",
    ): "security, cybersecurity, breach, breaches, intrusions, attacks",
    (
        "category",
        "Liability",
    ): "liability, litigation, lawsuit, lawsuits, infringement, damages",
    ("severity", "High"): "severe, critical, material, materially",
    ("severity", "Medium"): "significant, substantial, moderate",
    ("severity", "Low"): "limited, minor",
}

AI_RISK_RULES = Rules(
    (PageClass(RISK_PAGE_CLASS, "Risk factors that arise from AI.", ("ai", "risk")),),
    tuple(
        Term(lexicon, text, label)
        for (lexicon, label), texts in _WORD_LISTS.items()
        for text in texts.split(", ")
    ),
)
