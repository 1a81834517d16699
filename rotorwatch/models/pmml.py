"""Export a random forest as a PMML 4.4 document, which gateways can evaluate without Spark."""

from collections.abc import Sequence
from xml.etree.ElementTree import Element, SubElement, tostring

import pandas as pd

from rotorwatch.models.forest import LEAF

NAMESPACE = "http://www.dmg.org/PMML-4_4"
TARGET = "label"


def _add_mining_schema(model: Element, features: Sequence[str]) -> None:
    schema = SubElement(model, "MiningSchema")
    SubElement(schema, "MiningField", name=TARGET, usageType="target")
    for name in features:
        SubElement(schema, "MiningField", name=name, usageType="active")


def _add_tree(
    parent: Element, tree: pd.DataFrame, features: Sequence[str], labels: Sequence[str]
) -> None:
    nodes = {node.node_no: node for node in tree.itertuples()}

    def add_node(parent_element: Element, node_no: int, predicate: Element) -> None:
        node = nodes[node_no]
        total = float(sum(node.class_counts))
        element = SubElement(
            parent_element,
            "Node",
            id=str(node_no),
            score=labels[node.state],
            recordCount=repr(total),
        )
        element.append(predicate)
        if node.feature_no == LEAF:
            for label, count in zip(labels, map(float, node.class_counts)):
                prob = count / total if total else 0.0
                SubElement(
                    element,
                    "ScoreDistribution",
                    value=label,
                    recordCount=repr(count),
                    probability=repr(prob),
                )
            return
        split = {
            "field": features[node.feature_no],
            "operator": "lessOrEqual",
            "value": repr(float(node.threshold)),
        }
        add_node(element, 2 * node_no, Element("SimplePredicate", split))
        add_node(element, 2 * node_no + 1, Element("True"))

    model = SubElement(
        parent,
        "TreeModel",
        functionName="classification",
        splitCharacteristic="binarySplit",
    )
    _add_mining_schema(model, features)
    add_node(model, 1, Element("True"))


def forest_to_pmml(
    nodes: pd.DataFrame, features: Sequence[str], labels: Sequence[str]
) -> str:
    """Return a PMML document that averages the trees' class probabilities, matching Spark's random forest.

    ``labels`` lists the class names in index order, which is also the tie-breaking order.
    """
    root = Element("PMML", xmlns=NAMESPACE, version="4.4")
    SubElement(
        SubElement(root, "Header", description="Motor state classifier"),
        "Application",
        name="rotorwatch",
    )

    data_dictionary = SubElement(
        root, "DataDictionary", numberOfFields=str(len(features) + 1)
    )
    target = SubElement(
        data_dictionary,
        "DataField",
        name=TARGET,
        optype="categorical",
        dataType="string",
    )
    for label in labels:
        SubElement(target, "Value", value=label)
    for name in features:
        SubElement(
            data_dictionary,
            "DataField",
            name=name,
            optype="continuous",
            dataType="double",
        )

    model = SubElement(
        root,
        "MiningModel",
        functionName="classification",
        algorithmName="random forest",
    )
    _add_mining_schema(model, features)
    segments = SubElement(model, "Segmentation", multipleModelMethod="average")
    for tree_no, tree in nodes.groupby("tree_no"):
        segment = SubElement(segments, "Segment", id=str(tree_no + 1))
        SubElement(segment, "True")
        _add_tree(segment, tree, features, labels)
    return tostring(root, encoding="unicode")
